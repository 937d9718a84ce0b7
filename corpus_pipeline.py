"""From raw documents to training tokens.

Each stage takes the documents that the one before kept, and its result is
written and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apronflow.llm.byte_pairs import encode_documents
from apronflow.llm.decontamination import drop_contaminated
from apronflow.llm.line_dedup import drop_boilerplate
from apronflow.llm.near_duplicates import near_duplicates
from apronflow.llm.quality_rules import keep_good
from apronflow.llm.stages import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that much of their source repeats; n_chars follows the new text.

    A document that would lose over half of its text is a copy, which the next stage judges, and stays whole."""
    return drop_boilerplate(docs, max_loss=0.5).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to its text."""
    coded = encode_documents(docs, columns=("lang", "source"))
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", "exact")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
