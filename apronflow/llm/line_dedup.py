"""Boilerplate removal by how common a line is within its own site.

A line goes when the share of the host's pages that contain it exceeds a ratio.
Exact copies of a text are one page: a text stored many times says nothing about
its lines, and none of its copies may lose them for it.  Pages are counted per
(host, line fingerprint) with partial sums in each task, so a host with a third
of all pages costs no more than others.  By definition a
host has at most ``lines per page / ratio`` boilerplate lines; they are joined
to its pages as one short list, and the texts are never split over rows and put
together again.

Near copies of a text are pages of their own, so on a small site the lines that they share are
common.  Where such copies are still to be weeded out, ``max_loss`` leaves a page whole that
would lose more than that share of its text: it is a copy, not a page with a menu.

A null text stays null and an empty one empty.  Pages without a host form one
host of their own.  Blank lines are kept.  Columns of the input come back
unchanged but for the text, repeated rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.llm.stages import stored

#: A line on more than this share of a host's pages is boilerplate ...
MAX_RATIO = 0.1
#: ... if at least this many pages have it: on a host of a few pages a line of one page is over the ratio too.
MIN_PAGES = 2


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate(pages: DataFrame, host: Column, text: Column, max_ratio: float = MAX_RATIO,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """host and ``common``, the fingerprints of its boilerplate lines; hosts without any have no row."""
    lines = F.array_distinct(F.transform(
        F.filter(_lines(text), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line)))
    distinct = (pages.select(host.alias("host"), F.xxhash64(text).alias("copy"), lines.alias("lines"))
                .dropDuplicates(["host", "copy"]))
    counts = (distinct.select("host", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    totals = distinct.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("pages"))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, max_loss: float = 1.0) -> DataFrame:
    """``pages`` with boilerplate lines taken out of the text, but for pages that would lose more than ``max_loss`` of it."""
    old, new = F.col(f"page.{text}"), F.col("new")
    kept = F.when(F.char_length(new) < (1 - max_loss) * F.char_length(old), old).otherwise(new)
    return _cleaned(pages, host, text, max_ratio, min_pages).select("page", kept.alias("new")).select("page.*", "new").select(
        *[F.col("new").alias(c) if c == text else F.col(c) for c in pages.columns])


def _cleaned(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    rows = pages.select(F.struct(*pages.columns).alias("page"))
    common = stored(boilerplate(rows, F.col(f"page.{host}"), F.col(f"page.{text}"), max_ratio, min_pages), "boilerplate")
    lines = _lines(F.col(f"page.{text}"))
    return (rows.join(common, F.col(f"page.{host}").eqNullSafe(F.col("host")), "left")
            .select("page", F.when(F.col("common").isNull(), F.col(f"page.{text}")).otherwise(F.array_join(
                F.filter(lines, lambda line: ~F.array_contains("common", F.xxhash64(line))), "\n")).alias("new")))


def line_report(spark, folder: str) -> DataFrame:
    """Every document with its remaining text and the number of its lines dropped as boilerplate of its source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = lambda text: F.coalesce(F.when(text == "", 0).otherwise(F.size(_lines(text))), F.lit(0)).cast("long")
    return _cleaned(docs.select("doc_id", "source", "text"), "source", "text", MAX_RATIO, MIN_PAGES).select(
        "page.doc_id", "page.source", F.col("new").alias("text"), count(F.col("page.text")).alias("n_lines"),
        (count(F.col("page.text")) - count(F.col("new"))).alias("n_dropped"))
