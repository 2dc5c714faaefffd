"""Training-data operators: corpus token rollups, URL filters, exact vector
search, paragraph and line de-duplication, quality rules, sequence packing,
near-duplicate documents, main-text extraction, source mixing, filter audits,
secret scans and clustering.

Nothing else in the library imports this package.
"""
