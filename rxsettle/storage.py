"""File operations not covered by Spark's readers and writers, for any Hadoop file system.

Nothing here deletes or overwrites data. Outputs are committed with a single rename, so the file
system must support atomic directory renames, as HDFS, POSIX mounts and object stores with a
hierarchical namespace do.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, excluding hidden and staging paths."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        paths = (statuses[index].getPath().toString() for index in range(len(statuses)))
        return sorted(
            path for path in paths if not basename(path).startswith(("_", "."))
        )

    def names(self, directory: str) -> list[str]:
        return [basename(path) for path in self.matching(f"{directory}/*")]

    def count_numbered(self, prefix: str) -> int:
        """Count the consecutive paths ``<prefix>1``, ``<prefix>2``, ... that exist.

        Uses exponential search to avoid a directory listing.
        """
        upper_bound = 1
        while self.exists(f"{prefix}{upper_bound}"):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        offset = bisect_left(
            candidates, True, key=lambda n: not self.exists(f"{prefix}{n}")
        )
        return upper_bound // 2 + offset

    def rename(self, source: str, target: str) -> None:
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, path: str, write: Callable[[str], None]) -> None:
        """Write ``path`` atomically and idempotently: if it exists, ``write`` is not called."""
        if not self.exists(path):
            staging_path = f"{dirname(path)}/_draft-{uuid.uuid4().hex}"
            write(staging_path)
            self.rename(staging_path, path)

    def publish_parquet(self, df: DataFrame, path: str, *partition_by: str) -> None:
        self.publish(path, df.write.partitionBy(*partition_by).parquet)

    def publish_csv(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Publish ``df`` as CSV with a header, preserving whitespace and quotes in values."""
        writer = df.write.partitionBy(*partition_by).options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        self.publish(path, writer.csv)

    def stored(self, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet data at ``path``, computing and writing it first if it is missing."""
        if self.exists(path):
            return self.spark.read.parquet(path)
        df = compute()
        self.publish_parquet(df, path)
        return self.read_parquet(df.schema, path)

    def read_parquet(self, schema: StructType, *paths: str) -> DataFrame:
        """Read ``paths``; if none are given, return a DataFrame the optimiser knows is empty."""
        if paths:
            # This option allows each path to have its own partition directories.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            return reader.schema(schema).parquet(*paths)
        empty_df = self.spark.range(0).limit(0)
        return empty_df.select(F.lit(None).cast(schema).alias("row")).select("row.*")

    def publish_json(self, content: dict, path: str) -> None:
        self.publish(path, partial(self.write_json, content))

    def write_json(self, content: dict, path: str) -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(json.dumps(content).encode())

    def read_json(self, path: str) -> dict:
        with closing(self._fs.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())
