"""Boilerplate lines of web sites, found by the share of a site's pages that carry them.

A line is boilerplate if more than ``max_ratio`` of its site's pages have it,
and at least ``min_pages`` pages.  So that small sites are cleaned too, a line on two
or more pages is also boilerplate if most pages of its site have it.  Exact copies of a page count as one page.
The line stays on the page with the smallest id, so no content is lost, and goes
from all others.  Lines are compared without the blanks around them.

Blank lines always stay.  A null text stays null, a null site is a site of its
own, and rows are kept one to one; a page of nothing but boilerplate ends up with
an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.lineage import cut

MAX_RATIO = 0.1
MIN_PAGES = 5
#: Up to this many boilerplate lines (about 20 bytes each) are sent to every executor.
BROADCAST_LINES = 500_000


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Lines over the ratio: site, line (as hash), pages that have it, pages of the site, and the page that keeps it."""
    pages = docs.select(F.col(site).alias("site"), "doc_id", F.xxhash64("text").alias("page"),
                        F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_hash)).alias("lines"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    # Two steps: a line on a third of all pages is counted in many tasks before its counts meet.
    lines = (pages.select("site", "page", "doc_id", F.explode("lines").alias("line"))
             .groupBy("site", "line", "page").agg(F.min("doc_id").alias("keeper"))
             .groupBy("site", "line").agg(F.count("*").alias("pages"), F.min("keeper").alias("keeper"))
             .filter("pages > 1"))
    common = (F.col("pages") >= min_pages) & (F.col("pages") > max_ratio * F.col("site_pages"))
    return (lines.join(totals, lines["site"].eqNullSafe(totals["site"])).drop(totals["site"])
            .filter(common | (2 * F.col("pages") > F.col("site_pages"))))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Every document with all its columns in ``row``, the cleaned ``text``, and the number of ``dropped_lines``."""
    found = cut(boilerplate_lines(docs, site, max_ratio, min_pages))
    by_site = found.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "keeper"))).alias("keepers"))
    if found.count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)
    rows = docs.select(F.struct("*").alias("row"))
    keeper = F.col("keepers")
    kept = F.filter(F.split("row.text", "\n"),
                    lambda x: keeper[_line_hash(x)].isNull() | keeper[_line_hash(x)].eqNullSafe(F.col("row.doc_id")))
    cleaned = (rows.join(by_site, F.col(f"row.{site}").eqNullSafe(F.col("site")), "left")
               .select("row", F.when(keeper.isNull(), F.split("row.text", "\n")).otherwise(kept).alias("lines")))
    return cleaned.select("row", F.array_join("lines", "\n").alias("text"),
                          (F.size(F.split("row.text", "\n")) - F.size("lines")).alias("dropped_lines"))


def without_boilerplate(docs: DataFrame, site: str = "source") -> DataFrame:
    """The documents with their own columns; ``text`` and its length ``n_chars`` hold what is left."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return drop_boilerplate(docs, site).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
