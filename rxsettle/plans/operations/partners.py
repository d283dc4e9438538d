"""Export all outbound files in partner-specific layouts and profile their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxsettle.job import repeatable
from rxsettle.operators.layout import names
from rxsettle.plans import exchange
from rxsettle.plans.banks import extract
from rxsettle.plans.notices.job import NoticeJob
from rxsettle.plans.payments import job as payments
from rxsettle.plans.results.job import ResultJob
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.outbound import OutboundJob, manifest_of
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

_COLUMNS = {
    NoticeJob: names(exchange.LAYOUT),
    ResultJob: names(exchange.LAYOUT),
    payments.PaymentJob: payments.FILE_COLUMNS,
    extract.BankExtract: extract.FILE_COLUMNS,
}
_PROFILE_SCHEMA = """
    file_kind string, header string, position int, data_type string, row_count bigint,
    filled bigint, distinct_values bigint
"""


def compact_header(column: str) -> str:
    """Uppercase a column name and strip underscores. ``process_dt`` uses its claims table name."""
    return {"process_dt": "mrn_process_dt"}.get(column, column).replace("_", "").upper()


@repeatable
def partner_layout_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    header: Callable[[str], str] = compact_header,
) -> DataFrame:
    """Export notice, result, payment and bank files with the partners' headers and exact types.

    Rows that fail layout validation are quarantined and their claims keep their current state.
    Returns each column's position, data type and value counts, read back from the written files.
    """
    workspace = Workspace(spark, source, output)
    for cls in _COLUMNS:
        cls(workspace, run).finish_earlier_runs()
    snapshot = workspace.frozen()
    jobs = [
        cls(
            workspace,
            run,
            snapshot,
            headers={name: header(name) for name in columns},
            exact=True,
        )
        for cls, columns in _COLUMNS.items()
    ]
    nonempty_jobs = [job for job in jobs if job.execute()["rows_written"]]
    profiles = run_concurrently(
        spark, *(partial(_profile_columns, job) for job in nonempty_jobs)
    )
    empty_df = workspace.storage.read_parquet(StructType.fromDDL(_PROFILE_SCHEMA))
    return reduce(DataFrame.union, profiles, empty_df)


def _profile_columns(job: OutboundJob) -> DataFrame:
    """Profile a job's output files, unpivoting to count distinct values for all columns at once."""
    paths = [
        job.workspace.path(row[0])
        for row in manifest_of(job).select("file_path").collect()
    ]
    df = job.spark.read.parquet(*paths)
    values = F.array(*(_to_comparable_string(name, dtype) for name, dtype in df.dtypes))
    return (
        df.select(F.posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, 0, count)) AS filled"),
            F.count("value").alias("distinct_values"),
        )
        .select(
            F.lit(job.name).alias("file_kind"),
            _lookup_by_index(df.columns).alias("header"),
            (F.col("index") + 1).alias("position"),
            _lookup_by_index(dtype for _, dtype in df.dtypes).alias("data_type"),
            "row_count",
            "filled",
            "distinct_values",
        )
    )


def _to_comparable_string(name: str, dtype: str) -> Column:
    """Cast a column to string. Timestamps use epoch microseconds, as local time is ambiguous."""
    column = F.col(f"`{name}`")
    return (F.unix_micros(column) if dtype == "timestamp" else column).cast("string")


def _lookup_by_index(values: Iterable[str]) -> Column:
    return F.lit(list(values))[F.col("index")]
