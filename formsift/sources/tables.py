"""Table schemas and readers.

Every table is read with a declared schema (no inference), so a batch job and
a streaming job over the same folder see the same types. Request logs are
delivered at least once; ``read_distinct`` drops exact repeats by their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formsift.session import configure

LINKS = "array<struct<label:string,href:string>>"
_ENV = "request_id bigint, received_at timestamp_ntz, http_method string, ip string"

# Declared schema of each input table, in DDL form.
SCHEMAS: dict[str, str] = {
    "signup_requests": f"{_ENV}, body string",
    "submit_requests": f"{_ENV}, url string, content_length string, malformed boolean",
    "form_parts": ("request_id bigint, pos int, field string, value string, file_name string, "
                   "mime string, size bigint, content binary"),
    "download_requests": f"{_ENV}, url string",
    "challenge_verdicts": ("request_id bigint, success boolean, error_codes array<string>, "
                           "verified_at timestamp_ntz"),
    "provider_replies": ("request_id bigint, provider string, status int, body string, "
                         "replied_at timestamp_ntz"),
    "confirmations": "email string, confirmed_at timestamp_ntz",
    "object_versions": ("key string, version_id string, written_at timestamp_ntz, size bigint, "
                        "content_type string, etag string, content binary"),
    "issued_ids": "request_id bigint, submission_id string",
    "editor_downloads": f"{_ENV}, url string",
    "retry_replies": ("request_id bigint, provider string, attempt int, status int, body string, "
                      "replied_at timestamp_ntz"),
    "confirmation_clicks": "click_id bigint, subscriber_id string, clicked_at timestamp_ntz",
    "editors": (f"pos int, name string, role string, affil string, bio string, photo string, "
                f"position string, site string, links {LINKS}"),
    "contributors": "pos int, name string, photo string, method string, href string",
    "publications": (f"pos int, type string, year string, title string, authors string, "
                     f"venue string, desc string, bibtex string, links {LINKS}"),
    "catalog_events": f"pos int, date string, title string, place string, desc string, links {LINKS}",
}

# Columns whose equal values mark exact repeat deliveries of one row.
DELIVERY_KEYS: dict[str, list[str]] = {
    "signup_requests": ["request_id"],
    "submit_requests": ["request_id"],
    "download_requests": ["request_id"],
    "form_parts": ["request_id", "pos"],
    "challenge_verdicts": ["request_id"],
    "provider_replies": ["request_id"],
    "object_versions": ["version_id"],
    "issued_ids": ["request_id"],
    "editor_downloads": ["request_id"],
    "retry_replies": ["request_id", "attempt"],
    "confirmation_clicks": ["click_id"],
}


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one table of the folder ``tables`` with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def distinct_deliveries(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeat deliveries. Repeats share their key, so the shuffle
    is on the key only, and partial aggregation drops most repeats before it."""
    return df.dropDuplicates(DELIVERY_KEYS[name])


def read_distinct(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a log and keep one row per delivered record."""
    return distinct_deliveries(read(spark, tables, name), name)
