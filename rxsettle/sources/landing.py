"""Read landing directories as the ``claim_landing`` and ``landed_lines`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsettle.functions.dates import from_microseconds
from rxsettle.functions.text import uri_decode
from rxsettle.session import materialize
from rxsettle.sources.schemas import LANDING_FIELDS, text_columns

CLAIM_FILE_SCHEMA = text_columns(LANDING_FIELDS)


def read_claim_files(
    spark: SparkSession, path: str, schema: str = CLAIM_FILE_SCHEMA
) -> DataFrame:
    """Read the Parquet claim files under ``path``, casting every claim field to string.

    Override ``schema`` for senders that write some fields as numeric types.
    """
    return _select_claim_records(spark.read.schema(schema).parquet(path))


def stream_claim_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int,
    schema: str = CLAIM_FILE_SCHEMA,
) -> DataFrame:
    """Streaming version of ``read_claim_files``. Files are never split across micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _select_claim_records(reader.parquet(path))


def read_text_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the text files under ``path`` and number the lines within each file.

    Large files are read in parallel as multiple splits. Lines are materialized with sequential IDs
    per split, then offset by the number of lines in the preceding splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            _file_name(),
            _landed_utc(),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("body"),
        )
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(
            "file_name",
            "split_start",
            (running_total - F.col("last_read_no")).alias("shift"),
        )
    )
    return lines.join(offsets_df, ["file_name", "split_start"]).select(
        "file_name",
        F.expr("read_no + shift AS line_no"),
        F.lit(feed).alias("feed"),
        "landed_ts",
        "body",
    )


def _select_claim_records(df: DataFrame) -> DataFrame:
    row_no = F.expr("_metadata.row_index + 1 AS row_no")
    fields = (F.expr(f"string({name}) AS {name}") for name in LANDING_FIELDS)
    return df.select(_file_name(), row_no, _landed_utc(), *fields)


def _file_name() -> Column:
    return uri_decode("_metadata.file_name").alias("file_name")


def _landed_utc() -> Column:
    return from_microseconds(F.unix_micros("_metadata.file_modification_time")).alias(
        "landed_ts"
    )
