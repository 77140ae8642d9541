"""The line-item stream: Parquet files landing in a folder, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horizonlog.schema import RAW_LINE_ITEM_SCHEMA


def read_line_item_stream(spark: SparkSession, landing_path: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Raw line items as a stream, with the all-text schema given (never inferred).

    The file source takes files oldest first, so files landed in arrival
    order are consumed in that order; ``files_per_trigger`` bounds a
    micro-batch.
    """
    reader = spark.readStream.schema(RAW_LINE_ITEM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_path)
