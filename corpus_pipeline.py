"""From raw documents to training sequences, in five stages.

Each stage takes all rows that the one before it kept.  ``run`` writes every
stage's rows as Parquet in the shared folder and reads them again, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmark.llm.line_dedup import drop_repeated_passages
from lendmark.llm.mixing import mix_sources, take_mix
from lendmark.llm.near_duplicates import drop_near_duplicates
from lendmark.llm.packing import pack_documents
from lendmark.llm.quality_rules import keep_good_documents
from lendmark.sources.tables import load_table
from lendmark.sources.workspace import shared_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the cutoffs are learned from ``labels``."""
    return keep_good_documents(docs, load_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents left empty; null texts stay."""
    cut = drop_repeated_passages(docs, keep_emptied=False).select("row.*")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares."""
    return take_mix(docs, mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequences made from all of ``documents`` under ``sf_dir``."""
    docs, written = load_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = shared_path(spark, "corpus_pipeline", uuid.uuid4().hex, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        if written:
            _delete(spark, written)
        docs, written = spark.read.parquet(path), path
    return docs


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a stage's rows, written by this run, once the next stage has its own."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
