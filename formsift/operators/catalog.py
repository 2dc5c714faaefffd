"""Page catalogs: people for the about page, publications and events for the
events page. Values are trusted HTML and pass through unescaped; array order
is display order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions import initials, js_trim

PEOPLE_COLUMNS = ["kind", "pos", "name", "photo", "initials", "affil", "bio", "site", "position",
                  "credit", "href", "link_count"]


def _initials_if_no_photo():
    return F.when(F.col("photo").isNull() | (F.col("photo") == ""), initials(F.col("name")))


def people_directory(editors: DataFrame, contributors: DataFrame) -> DataFrame:
    """Editors and contributors in one listing: initials stand in for a
    missing photo; a contributor's credit links to ``href`` when it has one."""
    ed = editors.select(
        F.lit("editor").alias("kind"), "pos", "name", "photo", _initials_if_no_photo().alias("initials"),
        "affil", "bio", "site", "position", F.lit(None).cast("string").alias("credit"),
        F.lit(None).cast("string").alias("href"),
        F.when(F.col("links").isNull(), F.lit(0)).otherwise(F.size("links")).cast("int").alias("link_count"))
    co = contributors.select(
        F.lit("contributor").alias("kind"), "pos", "name", "photo", _initials_if_no_photo().alias("initials"),
        F.coalesce(F.col("method"), F.lit("")).alias("credit"), F.nullif(F.col("href"), F.lit("")).alias("href"))
    return ed.unionByName(co, allowMissingColumns=True).select(*PEOPLE_COLUMNS)


def catalog_listing(publications: DataFrame, events: DataFrame) -> DataFrame:
    """One row per link of each publication and event, or one row with null
    link fields when an entry has none. ``citation`` is the trimmed BibTeX."""
    pubs = publications.select(
        F.lit("publication").alias("kind"), "pos", "title", F.col("year").alias("when_text"),
        F.nullif(F.col("venue"), F.lit("")).alias("where_text"), F.col("desc").alias("description"),
        "authors", js_trim(F.col("bibtex")).alias("citation"), "links")
    evs = events.select(
        F.lit("event").alias("kind"), "pos", "title", F.col("date").alias("when_text"),
        F.nullif(F.col("place"), F.lit("")).alias("where_text"),
        F.coalesce(F.col("desc"), F.lit("")).alias("description"),
        F.lit(None).cast("string").alias("authors"), F.lit(None).cast("string").alias("citation"), "links")
    both = pubs.unionByName(evs)
    return (both.select("*", F.posexplode_outer("links").alias("link_pos", "link"))
            .select("kind", "pos", F.col("link_pos").cast("int").alias("link_pos"), "title", "when_text",
                    "where_text", "description", "authors", "citation",
                    F.col("link.label").alias("label"), F.col("link.href").alias("href")))
