"""From raw documents to packed training sequences.

STAGES lists the stages in order.  Each takes (spark, docs, sf_dir) and works on
all rows that the stage before it kept; what lies between stages is written as
Parquet.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import drop_contaminated
from wayfarer.llm.line_dedup import drop_repeated_lines
from wayfarer.llm.near_copies import one_of_each
from wayfarer.llm.packing import pack_documents
from wayfarer.llm.quality_rules import keep_good
from wayfarer.llm.storage import read_documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, taken together, find good."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which no word is left go."""
    kept = drop_repeated_lines(docs).where(r"n_dropped = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
