"""Fixed-schema readers for the intake logs, provider exports and catalogs."""

from formsift.sources.tables import SCHEMAS, read, read_distinct

__all__ = ["SCHEMAS", "read", "read_distinct"]
