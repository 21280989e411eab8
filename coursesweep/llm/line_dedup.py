"""Boilerplate lines removed by how many of a site's pages have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.stored import stored

RATIO = 0.02
# Fewer pages than this don't make a line repeated, however small the site.
LEAST_PAGES = 3
# Share of its text that a page must have beside common lines; pages with less are near copies.
LEAST_OWN = 0.2
# A line on more than this part of a site's pages is boilerplate even if the pages have little else.
MOST = 0.8


def _bare(line: Column) -> Column:
    """The line without ASCII white space around it."""
    return F.trim(line, F.lit(" \t\n\v\f\r"))


def _key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """(host, lines): the hashes of each site's boilerplate lines, from ``pages`` (host, text).

    A page counts once for each line it has, and pages with the same text count
    once. Pages with hardly any text but lines that are common on the site are near copies of each
    other and don't count, so that copies don't turn their own content into boilerplate. But a line on more than MOST of all pages always
    goes, so thin pages lose their menu. A site has fewer common lines than a page has lines, divided by ``ratio``, on average.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: _bare(line) != "")
    lines = F.array_distinct(F.transform(lines, lambda line: F.struct(_key(line).alias("key"), F.length(_bare(line)).alias("size"))))
    page = stored(pages.select("host", F.xxhash64("text").alias("page"), lines.alias("lines")).dropDuplicates(["host", "page"]), "pages")
    total = page.groupBy("host").agg(F.count("*").alias("pages"))

    def frequent(lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
        often = counts.join(total, "host").where(F.col("n") > ratio * F.col("pages"))
        nearly_all = F.when(F.col("n") > MOST * F.col("pages"), F.col("line"))
        return often.groupBy("host").agg(F.collect_set("line").alias("common"), F.collect_set(nearly_all).alias("always"))

    common = stored(frequent(page.select("host", F.explode("lines.key").alias("line"))), "common-lines")
    size = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])
    own = F.filter("lines", lambda line: ~F.array_contains("common", line["key"]))
    differing = page.join(common.drop("always"), "host").where(size(own) >= LEAST_OWN * size(F.col("lines")))
    found = frequent(differing.select("host", F.explode(F.array_intersect("lines.key", "common")).alias("line")))
    found = common.select("host", "always").join(found.select("host", "common"), "host", "left")
    return found.select("host", F.array_union("always", F.coalesce("common", F.array().cast("array<long>"))).alias("lines"))


def remove_boilerplate(
    docs: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines cut from their text, and the columns lines_total and lines_removed.

    A line is boilerplate if more than ``ratio`` of its site's pages have it,
    and at least ``least_pages``, not counting copies and near copies. White space around a line doesn't matter.
    Blank lines stay. A page that is all boilerplate keeps its row with
    an empty text, a null text stays null, and pages without a site count as one site.
    Other columns and repeated rows are kept as they are, but for columns with the new names.
    """
    docs = docs.drop("lines_total", "lines_removed")
    site = F.coalesce(F.col(f"`{host}`").cast("string"), F.lit(""))
    common = stored(boilerplate(docs.select(site.alias("host"), "text").where("text is not null"), ratio, least_pages), "boilerplate")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # so that no column has a name used here
    joined = docs.select(row, site.alias("host")).join(common, "host", "left")
    lines = F.split("row.text", "\n")
    drop = F.coalesce("lines", F.array().cast("array<long>"))
    kept = F.filter(lines, lambda line: ~F.array_contains(drop, _key(line)) | (_bare(line) == ""))
    out = joined.select("row", lines.alias("all"), kept.alias("kept"))
    rest = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return out.select(
        *rest,
        F.coalesce(F.size("all"), F.lit(0)).alias("lines_total"),
        (F.size("all") - F.size("kept")).alias("lines_removed"),
    )
