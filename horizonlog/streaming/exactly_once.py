"""Exactly-once results from ``foreachBatch`` with append-only tables.

Every table a streaming job maintains is append-only Parquet. Rows written
by a micro-batch carry ``(batch_id, attempt)``; when all of a batch's writes
are done, one row is appended to a commit log. Readers see only rows of a
committed attempt, one attempt per batch. A batch reads the state committed
by earlier batches only, so replaying it after a crash (Spark re-runs the
last batch whose offsets were not committed) recomputes the same rows and
can never count anything twice. Nothing is deleted or rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.session import path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class BatchTables:
    """A folder of append-only tables maintained by one streaming job."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 partition_columns: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.partition_columns = partition_columns or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored_schema(self, name: str) -> T.StructType:
        return T.StructType(self.schemas[name].fields + [
            T.StructField("_batch_id", T.LongType()), T.StructField("_attempt", T.StringType())])

    def append(self, name: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields]
        writer = (df.select(*cols, F.lit(batch_id).cast("long").alias("_batch_id"),
                            F.lit(attempt).alias("_attempt"))
                  .write.mode("append"))
        if name in self.partition_columns:
            writer = writer.partitionBy(self.partition_columns[name])
        writer.parquet(self.path(name))

    def commit(self, batch_id: int, attempt: str) -> None:
        row = [(batch_id, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).write.mode("append") \
            .parquet(self.path("_commits"))

    def committed(self, before: int | None = None) -> DataFrame:
        """One committed attempt per batch (the latest commit wins)."""
        path = self.path("_commits")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA).select(
                F.col("batch_id").alias("_batch_id"), F.col("attempt").alias("_attempt"))
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        return (commits.groupBy("batch_id")
                .agg(F.max_by("attempt", "committed_at").alias("attempt"))
                .select(F.col("batch_id").alias("_batch_id"), F.col("attempt").alias("_attempt")))

    def read(self, name: str, before: int | None = None, keep_batch: bool = False,
             partitions: list | None = None) -> DataFrame:
        """Committed rows of a table (of batches before ``before`` if given).

        ``partitions`` limits a partitioned table to those values of its
        partition column, which prunes the folders read.
        """
        path = self.path(name)
        if not path_exists(self.spark, path):
            rows = self.spark.createDataFrame([], self._stored_schema(name))
        else:
            rows = self.spark.read.schema(self._stored_schema(name)).parquet(path)
        if partitions is not None and name in self.partition_columns:
            rows = rows.where(F.col(self.partition_columns[name]).isin(partitions))
        # The commit log has one row per micro-batch; it grows with the life
        # of the stream, so the planner (and AQE at runtime) decide from its
        # measured size whether to broadcast it.
        out = rows.join(self.committed(before), ["_batch_id", "_attempt"])
        return out.drop("_attempt") if keep_batch else out.drop("_batch_id", "_attempt")


def new_attempt() -> str:
    return uuid.uuid4().hex
