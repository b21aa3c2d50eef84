"""File readers and writers for the lending and councils feeds.

Readers
  ``read_feed``       CSV (header skipped, columns bound by position) or
                      multi-line JSON arrays (fields bound by name), chosen by
                      extension or given explicitly; bad cells become NULL.
  ``read_csv_inferred`` headed CSV with inferred types (council files).

Writers
  ``write_csv``        headed CSV over many files, text kept byte-exact.
  ``write_json_arrays`` one JSON array of row objects per file, many files.
  ``write_csv_with_bom`` one CSV file starting with a byte-order mark and with
                      no final newline, as council files arrive.
  ``overwrite_parquet`` replace a Parquet table.

Every writer is a Spark job: rows never pass through the driver.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUPPORTED_FORMATS = ("csv", "json", "jsonl", "parquet")

# Timestamps are written with microseconds and an explicit offset so they
# come back as the same instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that keep text exact: no trimming, quotes escaped by doubling,
# timestamps with microseconds.
_CSV_COMMON = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
}
# Writing: NULL is an empty cell, an empty string is written quoted ("").
_CSV_WRITE = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
# Reading: only an unquoted empty cell is NULL; a quoted "" stays an empty
# string.  The parser reports unquoted empty cells as the null marker, a
# control character that does not occur in text.
CSV_NULL_MARKER = "\u0000"
_CSV_READ = {**_CSV_COMMON, "nullValue": CSV_NULL_MARKER, "emptyValue": ""}


def feed_format(path: str) -> str:
    """Format named by the text after the last dot, lower-cased."""
    if not path:
        raise ValueError("an input path is required")
    ext = os.path.basename(path.rstrip("/")).rsplit(".", 1)[-1].lower() if "." in path else ""
    if ext not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported input format {ext!r} for {path}; expected one of {SUPPORTED_FORMATS}")
    return ext


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str | None = None,
    *,
    header: bool = True,
    mode: str = "PERMISSIVE",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a feed with a declared schema.

    CSV: the header line is skipped, not checked, and columns bind by position;
    a cell that does not fit its type becomes NULL and its row stays.  A file whose cells
    may hold line breaks is read by one task; pass ``line_breaks=False`` for feeds without
    any, and several tasks share each large file.  JSON: each
    file is one array of row objects (multi-line mode); fields bind by name and
    files in sub-folders are included.  JSON lines (``jsonl``): one row object
    per line, bound by name; files split across tasks.  Parquet: columns bind by name and are
    cast to the declared types, a value that does not fit becoming NULL;
    other columns are ignored.  Raises ``ValueError`` for a missing
    session, an empty path or an unsupported format, and ``FileNotFoundError``
    when nothing exists at the path.
    """
    if spark is None:
        raise ValueError("a Spark session is required")
    fmt = (fmt or feed_format(path)).lower()
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported input format {fmt!r}")
    if not path:
        raise ValueError("an input path is required")
    reader = spark.read.schema(schema).option("mode", mode)
    try:
        if fmt == "csv":
            df = (
                reader.options(**_CSV_READ)
                .option("header", header)
                .option("enforceSchema", True)
                .option("multiLine", line_breaks)
                .csv(path)
            )
        elif fmt == "jsonl":
            df = (
                reader.option("timestampFormat", TIMESTAMP_FORMAT)
                .option("recursiveFileLookup", True)
                .json(path)
            )
        elif fmt == "parquet":
            raw = spark.read.parquet(path)
            df = raw.select(
                *[
                    (F.col(f.name).try_cast(f.dataType) if f.name in raw.columns
                     else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        else:
            df = (
                reader.option("multiLine", True)
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .option("recursiveFileLookup", True)
                .json(path)
            )
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(path) from err
        raise
    return df


def write_csv(df: DataFrame, path: str, *, header: bool = True, max_rows_per_file: int = 1_000_000) -> None:
    """Write headed CSV files (one header line per file), replacing ``path``.

    Text is written exactly: no trimming, NULL as an empty cell and an empty
    string as ``""``; timestamps with microseconds and offset; doubles in
    their shortest exact form.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_WRITE)
        .option("header", header)
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``df`` as files that each hold one JSON array of row objects.

    Rows are grouped into shards of at most ``rows_per_file`` consecutive rows
    of an input partition (the shard id comes from the row's position, so
    repeated rows spread like any others and no shard outgrows the bound);
    each shard is serialised by one task into one file under
    ``path/shard=<id>/``.  Every row has all columns as keys, NULLs as null.
    """
    cols = df.columns
    # Rows are numbered by their position in their partition.  Sorting each
    # partition by all columns first (no shuffle) fixes that position, so a
    # retried task assigns every row to the same shard as the first attempt.
    row_pos = F.monotonically_increasing_id()
    shard = F.floor(row_pos / F.lit(rows_per_file)).cast("bigint")
    arrays = (
        df.sortWithinPartitions(*cols)
        .withColumn("_shard", shard)
        .groupBy("_shard")
        .agg(
            F.to_json(
                F.collect_list(F.struct(*[F.col(c) for c in cols])),
                {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"},
            ).alias("value")
        )
        .withColumnRenamed("_shard", "shard")
    )
    arrays.write.mode("overwrite").partitionBy("shard").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON row object per line (splittable on read), replacing ``path``."""
    df.write.mode("overwrite").options(timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields=False).json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_json_arrays`` (or any folder of JSON
    array files) by field name with the declared schema."""
    return read_feed(spark, path, schema, "json")


def write_csv_with_bom(df: DataFrame, file_path: str) -> None:
    """Write ``df`` as the single CSV file ``file_path``: a UTF-8 byte-order
    mark, a header line, empty cells for NULLs, text quoted where needed, and
    no newline after the last row -- the layout in which area files arrive.

    Lines are built with Spark expressions; one task streams them, in order,
    into the file through the storage's file-system client (local, HDFS or
    object stores alike), replacing an earlier file of that name.  A single
    file is what the layout asks for, so this suits lookup tables.
    """
    cols = df.columns

    def cell(c):
        text = F.col(c).cast("string")
        needs_quotes = text.rlike('[",\r\n]') | (text == "") | (F.length(text) != F.length(F.trim(text)))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))

    header = "\ufeff" + ",".join(cols)
    lines = df.select(F.concat_ws(",", *[cell(c) for c in cols]).alias("line")).coalesce(1)

    # Spark's own reading of the path: one without a scheme belongs to its default file system.
    spark = df.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(file_path)
    target = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    target = re.sub(r"^file:/+", "file:///", target)

    def write_partition(rows):
        from pyarrow import fs
        from pyspark import TaskContext

        filesystem, inner = fs.FileSystem.from_uri(target)
        filesystem.create_dir(os.path.dirname(inner), recursive=True)
        # Each task attempt writes its own file and moves it into place when
        # complete, so a retried or speculative attempt never exposes a
        # half-written file.
        ctx = TaskContext.get()
        attempt = f"{inner}.attempt-{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}"
        with filesystem.open_output_stream(attempt) as out:
            out.write(header.encode("utf-8"))
            for row in rows:
                out.write(("\n" + row.line).encode("utf-8"))
        filesystem.move(attempt, inner)

    lines.foreachPartition(write_partition)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with names from the header and types inferred from values."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def overwrite_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the Parquet table at ``path`` (unpartitioned by default)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
