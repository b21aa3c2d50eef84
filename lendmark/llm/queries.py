"""The operators applied to a folder of stored tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmark.llm.bin_filling import fill_sequences
from lendmark.llm.license_scan import find_licenses
from lendmark.llm.line_dedup import drop_repeated_passages
from lendmark.llm.mixing import mix_sources
from lendmark.llm.near_duplicates import near_duplicates
from lendmark.llm.packing import pack_documents
from lendmark.llm.personal_data import KINDS, find_personal_data
from lendmark.llm.quality_model import score_quality
from lendmark.llm.quality_rules import judge_documents
from lendmark.llm.staging import stored
from lendmark.llm.vector_codes import compress_vectors, with_label_error, written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    found = drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "row.text", "n_removed")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mix_sources(_table(spark, tables_dir, "documents"))
    rows = mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sequences of power-of-two lengths, each with a checksum of its tokens."""
    packed = pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    rank = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    ordered = F.transform(F.array_sort(F.transform(F.concat("pattern_spans", "model_spans"), lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x.alias("span")))), lambda x: x["span"])
    count = lambda kind: F.size(F.filter("pattern_spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("pattern_spans")), 256).alias("base_sha256"), written(ordered).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def filled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in training sequences filled as full as possible, each piece with a checksum of its tokens."""
    return fill_sequences(_table(spark, tables_dir, "documents"), content=F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a short code, with its error and that of all vectors of its label."""
    found = compress_vectors(_table(spark, tables_dir, "embeddings"))
    codes = with_label_error(stored(found.codes, "codes"))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return codes.select("vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(written(found.codebooks)), 256).alias("codebooks_sha256"))
