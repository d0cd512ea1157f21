"""Remove lines that a site repeats on many of its pages.

A line's share is the number of the site's pages that contain it over the
number of its pages. Lines above a given share are boilerplate there, and may
still be content elsewhere. Copies of a page count once, so that a page which
a site serves many times doesn't turn into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.tables import load


#: On a site too small for the least number of pages, a line on this share of them is boilerplate, if on as many as this.
SMALL_SITE_SHARE, FEWEST_PAGES = 0.6, 3


def _line_key(line: Column) -> Column:
    """The same number for lines that differ in outer white space only."""
    return F.xxhash64(F.trim(F.regexp_replace(line, "\r$", "")))


def boilerplate_lines(docs: DataFrame, site_column: str, text_column: str, share: float, least_pages: int) -> DataFrame:
    """Per ``site``: the keys of its boilerplate lines (``lines``).

    A site has at most its mean number of lines per page over ``share`` of them.
    """
    page = docs.select(F.col(site_column).alias("site"), F.xxhash64(text_column).alias("page"), F.split(text_column, "\n").alias("lines")).where(F.col("lines").isNotNull())
    lines = page.select("site", "page", F.explode(F.array_distinct(F.transform("lines", _line_key))).alias("line"))
    pages = page.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    counts = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min(least_pages, FEWEST_PAGES))
    frequent = counts.alias("c").join(pages.alias("p"), F.expr("c.site <=> p.site")).where(F.col("n") > share * F.col("pages"))
    enough = F.least(F.lit(float(least_pages)), F.greatest(F.lit(float(FEWEST_PAGES)), SMALL_SITE_SHARE * F.col("pages")))
    frequent = frequent.where(F.col("n") >= enough)
    return frequent.groupBy("c.site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site_column: str = "source", text_column: str = "text", share: float = 0.02, least_pages: int = 10) -> DataFrame:
    """Drop lines found on more than ``share`` of a site's pages, and on ``least_pages`` of them at least.

    A site with few pages loses the lines that are on most of them.
    Returns every row with the remaining text and ``lines_dropped``; other
    columns are kept. Blank lines always stay. A null text stays null; rows
    without a site are a site of their own. A column that is named
    ``lines_dropped`` already is replaced.
    """
    docs = docs.drop("lines_dropped")
    found = staged(boilerplate_lines(docs, site_column, text_column, share, least_pages), "lines")
    found = found.select(F.struct("site", "lines").alias("_site"))
    joined = docs.join(found, F.col(site_column).eqNullSafe(F.col("_site.site")), "left")
    dropped, lines = F.col("_site.lines"), F.split(text_column, "\n")
    stays = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(dropped, _line_key(line)))
    kept = joined.withColumn("_kept", F.when(dropped.isNotNull(), stays).otherwise(lines))
    return kept.select(
        *[F.array_join("_kept", "\n").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("lines_dropped"),
    )


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(load(spark, tables, "documents")).select("doc_id", "source", "text", "lines_dropped")
