"""Page catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formsift.operators import catalog as ops
from formsift.sources import read


def people_directory(spark: SparkSession, tables: str) -> DataFrame:
    return ops.people_directory(read(spark, tables, "editors"), read(spark, tables, "contributors"))


def catalog_listing(spark: SparkSession, tables: str) -> DataFrame:
    return ops.catalog_listing(read(spark, tables, "publications"), read(spark, tables, "catalog_events"))


# Reference SQL (DuckDB, tables as views) for catalog_listing.
CATALOG_LISTING_SQL = r"""
WITH entries AS (
  SELECT 'publication' AS kind, pos, title, year AS when_text, nullif(venue, '') AS where_text,
         "desc" AS description, authors,
         regexp_replace(bibtex, '^[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS citation,
         links
  FROM publications
  UNION ALL
  SELECT 'event', pos, title, date, nullif(place, ''), coalesce("desc", ''), NULL, NULL, links
  FROM catalog_events)
SELECT kind, pos, NULL::INTEGER AS link_pos, title, when_text, where_text, description, authors, citation,
       NULL::VARCHAR AS label, NULL::VARCHAR AS href
FROM entries WHERE links IS NULL OR len(links) = 0
UNION ALL
SELECT kind, pos, (i - 1)::INTEGER, title, when_text, where_text, description, authors, citation,
       links[i].label, links[i].href
FROM entries, range(1, len(links) + 1) AS r(i)
WHERE links IS NOT NULL AND len(links) > 0
"""

# Reference SQL (DuckDB, tables as views) for people_directory.
PEOPLE_DIRECTORY_SQL = r"""
WITH p AS (
  SELECT 'editor' AS kind, pos, name, photo, affil, bio, site, position, NULL::VARCHAR AS credit,
         NULL::VARCHAR AS href, coalesce(len(links), 0)::INTEGER AS link_count FROM editors
  UNION ALL
  SELECT 'contributor', pos, name, photo, NULL, NULL, NULL, NULL, coalesce(method, ''), nullif(href, ''),
         NULL::INTEGER FROM contributors)
SELECT kind, pos, name, photo,
       CASE WHEN photo IS NULL OR photo = '' THEN
         array_to_string(list_transform(
           list_filter(regexp_split_to_array(name, '[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+'),
                       lambda w: w <> '')[1:2],
           lambda w: upper(substring(w, 1, 1))), '') END AS initials,
       affil, bio, site, position, credit, href, link_count
FROM p
"""
