"""Boilerplate lines: lines that a large share of a site's pages repeat.

A line counts once per page, and pages with the same text count as one page: copies of a page do not make
its lines boilerplate. The lines over the ratio are few for each site, since a page with n lines adds
at most n shares: a site has at most (mean lines per page) / ratio of them. Only these are joined back to
the pages, as one array of line hashes per site, so the texts themselves are never shuffled by line.

Near copies of a page can count as one page too. Each page then has a few marks: the smallest hash of its runs
of three words, under several orders of the hashes. Pages with little text of their own mostly have the same
marks, so the different marks on a line's pages count near copies about once, and other pages by the share of
their text that is their own. No pairs of pages are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage, scratch_path

# A line is boilerplate when more than this share of a site's pages holds it, and at least so many pages.
MAX_RATIO = 0.01
MIN_PAGES = 5
# Each reverses some bits of a hash, which gives the hashes another order.
_ORDERS = [0, 0x5BD1E995A3C59AC3, 0x27D4EB2F165667C5, 0x3C6EF372FE94F82B]


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def _marks(text: Column) -> Column:
    """The smallest hash of three words in a row under each order."""
    words = F.transform(F.split(text, r"\s+"), lambda word: F.xxhash64(word))
    # One array of one element binds the words, so that they are split and hashed once.
    runs = F.flatten(F.transform(F.array(words), lambda w: F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))))
    return F.flatten(F.transform(F.array(runs), lambda r: F.array(*[
        F.array_min(F.transform(r, lambda h, order=order: h.bitwiseXOR(F.lit(order)))) for order in _ORDERS])))


def _different_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """Per key, how many different pages there are when near copies count once: the most marks of any order."""
    marked = pages.select(*keys, F.posexplode("marks").alias("order", "mark")).distinct()
    return marked.groupBy(*keys, "order").agg(F.count("*").alias("n")).groupBy(*keys).agg(F.max("n").alias("n"))


def site_boilerplate(pages: DataFrame, site: Column, text: Column, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, near_copies_once: bool = False) -> DataFrame:
    """Per site with such lines: ``site`` and ``boilerplate``, the 64-bit hashes of its trimmed lines over the ratio.

    Blank lines are never boilerplate. A null site is a site of its own.
    """
    # Only hashes are shuffled to tell copies apart.
    marks = [_marks(text).alias("marks")] if near_copies_once else []
    pages = pages.select(site.alias("site"), F.xxhash64(text).alias("page"), F.array_distinct(_line_hashes(text)).alias("lines"), *marks)
    pages = pages.dropDuplicates(["site", "page"])
    if near_copies_once:
        # Read twice below; the marks are worth keeping.
        pages = cut_lineage(pages)
    lines = pages.select("site", F.explode("lines").alias("line"), *["marks"] * near_copies_once)
    lines = lines.filter(F.col("line") != F.xxhash64(F.lit("")))
    if near_copies_once:
        counted = _different_pages(lines, "site", "line").withColumnRenamed("n", "pages")
        totals = _different_pages(pages, "site").select(F.col("site").alias("of_site"), F.col("n").alias("total"))
    else:
        counted = lines.groupBy("site", "line").agg(F.count("*").alias("pages"))
        totals = pages.groupBy(F.col("site").alias("of_site")).agg(F.count("*").alias("total"))
    return (
        counted.filter(F.col("pages") >= min_pages)
        .join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .filter(F.col("pages") > max_ratio * F.col("total"))
        .groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, max_loss: float = 1.0, near_copies_once: bool = False) -> DataFrame:
    """Remove boilerplate lines from every page and add ``n_dropped_lines``.

    All rows and columns stay; only the text changes. A null text stays null and loses no line; a text made
    of boilerplate alone becomes empty. A page that would lose more than the share ``max_loss`` of its
    characters is left as it is: it is a variant of pages that many others repeat, not a page with a frame
    around its content. With ``near_copies_once``, pages that are nearly the same count as one page, so that their
    content is not taken for boilerplate. An input column named ``n_dropped_lines`` is replaced.
    """
    pages = pages.drop("n_dropped_lines")
    spark = pages.sparkSession
    path = os.path.join(scratch_path(spark, "boilerplate"), "sites")
    # Written first, so that the planner knows the size of this small side of the join.
    site_boilerplate(pages, F.col(site_col), F.col(text_col), max_ratio, min_pages, near_copies_once).write.parquet(path)
    sites = spark.read.parquet(path)
    joined = pages.select(F.struct("*").alias("row")).join(sites, F.col("row")[site_col].eqNullSafe(F.col("site")), "left")
    text = F.col("row")[text_col]
    keep = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(F.col("boilerplate"), F.xxhash64(F.trim(line))))
    kept = joined.select("row", F.when(F.col("boilerplate").isNotNull(), keep).alias("lines"))
    kept = kept.select("row", F.array_join("lines", "\n").alias("kept"), F.size("lines").alias("n_lines"))
    # Null where the site has no boilerplate, the text is null, or the page would lose too much.
    changed = F.coalesce(F.length("kept") >= (1 - max_loss) * F.length(text), F.lit(False))
    columns = [F.when(changed, F.col("kept")).otherwise(text).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in pages.columns]
    dropped = F.when(changed, F.size(F.split(text, "\n")) - F.col("n_lines")).otherwise(0)
    return kept.select(*columns, dropped.cast("long").alias("n_dropped_lines"))
