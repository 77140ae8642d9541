"""The history of published customer logs as one typed table, and its changes.

Published days are full copies in text files of two layouts. Loading puts them into
one Parquet table with the declared column types, a partition per day, and restores
the order counts that the legacy layout has overwritten. From that table, the
change history has one row per period in which a customer's row stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.config import HORIZONS
from horizonlog.operators.metrics import LEGACY_FREQ_HORIZONS
from horizonlog.operators.snapshots import SNAPSHOT_FILE_QUARANTINE_SQL, SNAPSHOT_LINES_SQL
from horizonlog.plans.snapshot_table import overwrite_partitions
from horizonlog.schema import customer_log_columns, customer_log_schema
from horizonlog.session import materialize
from horizonlog.sources.snapshot_files import checked_snapshot_rows, file_layouts

# How far spend divided by AOV may lie from a whole number of orders.
COUNT_TOLERANCE = 0.001


def history_schema(horizons=HORIZONS) -> T.StructType:
    """The published columns with money as 32-bit floats, the layout flag and the day."""
    return T.StructType(customer_log_schema(horizons, T.FloatType()).fields + [
        T.StructField("legacy", T.BooleanType()), T.StructField("partition_date", T.DateType())])


def restored_count(spend: str, aov: str):
    """Orders behind a published spend and AOV, or NULL where they name no whole number."""
    ratio = F.try_divide(spend, aov)
    count = F.round(ratio)
    return F.when((F.abs(ratio - count) <= COUNT_TOLERANCE) & count.between(1, 2 ** 31 - 1),
                  count.cast("int"))


def load_snapshot_history(spark: SparkSession, lines: DataFrame, table: str, location: str,
                          quarantine: str, horizons=HORIZONS) -> DataFrame:
    """Load published file lines into ``table``; returns the table.

    The table is created at ``location`` if it is missing. Lines that can't be read
    as a customer row are written to ``quarantine``, a new folder, with the reason.
    Of several rows of a customer on one day, the one with most orders stays, then
    the largest spend, the last file and the last line. Each day that the lines
    hold is replaced as a whole, so loading them again changes nothing.
    """
    columns = customer_log_columns(horizons)
    checked = materialize(checked_snapshot_rows(lines, horizons), "snapshot-lines")
    (checked.where(F.col("reason").isNotNull())
     .select(F.col("source_file").alias("file_path"), "line_no", "line", "reason")
     .write.mode("errorifexists").parquet(quarantine))

    layouts = file_layouts(lines).withColumnRenamed("file_path", "source_file")
    rows = (checked.where(F.col("reason").isNull()).join(layouts, "source_file", "left")
            .withColumn("legacy", F.coalesce("legacy", F.lit(False))))
    for n in LEGACY_FREQ_HORIZONS:
        if n in horizons:
            true_count = restored_count(f"spend_{n}_days", f"aov_{n}_days")
            rows = rows.withColumn(f"freq_{n}_days", F.when(F.col("legacy"), true_count)
                                   .otherwise(F.col(f"freq_{n}_days")))
    order = F.struct("lifetime_order_cnt", "lifetime_spend", "source_file", "line_no")
    kept = (rows.groupBy("partition_date", "email")
            .agg(F.max_by(F.struct(*columns[1:], "legacy"), order).alias("row"))
            .select("email", "row.*", "partition_date"))

    schema = history_schema(horizons)
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({declared}) USING parquet "
              f"PARTITIONED BY (partition_date) LOCATION '{location}'")
    stored = kept.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    overwrite_partitions(spark, table, stored.hint("rebalance", "partition_date"))
    return spark.table(table)


def history_versions(history: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per customer and unbroken run of published days with equal values.

    ``valid_from`` and ``valid_to`` are the run's first and last day; days without
    any snapshot don't count. ``is_current`` marks runs up to the latest day. For any
    published day, the rows valid on it are that day's snapshot.
    """
    values = customer_log_columns(horizons)[1:]
    # One row per published day, so numbering them takes one small task.
    days = history.select("partition_date").distinct().select(
        "partition_date", F.row_number().over(Window.orderBy("partition_date")).alias("day_no"),
        F.max("partition_date").over(Window.partitionBy()).alias("latest"))
    # A customer has at most one row a day.
    by_day = Window.partitionBy("email").orderBy("partition_date")
    row = F.struct(*values)
    follows = (F.col("day_no") == F.lag("day_no").over(by_day) + 1) \
        & row.eqNullSafe(F.lag(row).over(by_day))
    return (history.join(F.broadcast(days), "partition_date")
            .withColumn("is_first", F.coalesce(~follows, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("is_first").over(by_day))
            .groupBy("email", "run")
            .agg(*(F.first(c).alias(c) for c in values),
                 F.min("partition_date").alias("valid_from"),
                 F.max("partition_date").alias("valid_to"),
                 F.max(F.col("partition_date") == F.col("latest")).alias("is_current"))
            .select("email", *values, "valid_from", "valid_to", "is_current"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _history_load_sql() -> str:
    counts = []
    for n in LEGACY_FREQ_HORIZONS:
        ratio = f"(spend_{n}_days / nullif(aov_{n}_days, 0))"
        counts.append(f"CASE WHEN NOT legacy THEN freq_{n}_days WHEN round({ratio}) >= 1 "
                      f"AND abs({ratio} - round({ratio})) <= {COUNT_TOLERANCE} "
                      f"THEN CAST(round({ratio}) AS INTEGER) END AS freq_{n}_days")
    columns = ", ".join(f"CAST({f.name} AS FLOAT) AS {f.name}" if f.dataType == T.FloatType()
                        else f.name for f in history_schema().fields[:-2])
    return f"""WITH {SNAPSHOT_LINES_SQL},
bad AS ({SNAPSHOT_FILE_QUARANTINE_SQL}),
good AS (SELECT t.* REPLACE ({", ".join(counts)})
  FROM (SELECT t.*, coalesce(y.legacy, false) AS legacy FROM typed_rows t
        LEFT JOIN layouts y ON y.file_path = t.source_file) t
  ANTI JOIN bad b ON b.file_path = t.source_file AND b.line_no = t.line_no),
kept AS (SELECT *, row_number() OVER (PARTITION BY partition_date, email
    ORDER BY lifetime_order_cnt DESC NULLS LAST, lifetime_spend DESC NULLS LAST,
             source_file DESC, line_no DESC) AS k FROM good)
SELECT {columns}, partition_date, legacy FROM kept WHERE k = 1"""


def _history_versions_sql() -> str:
    values = ", ".join(customer_log_columns()[1:])
    return f"""WITH history AS ({SNAPSHOT_HISTORY_LOAD_SQL}),
days AS (SELECT partition_date, row_number() OVER (ORDER BY partition_date) AS day_no
         FROM (SELECT DISTINCT partition_date FROM history)),
runs AS (SELECT h.*, day_no - row_number() OVER (PARTITION BY email, {values}
           ORDER BY day_no) AS run FROM history h JOIN days USING (partition_date))
SELECT email, {values}, min(partition_date) AS valid_from, max(partition_date) AS valid_to,
       max(partition_date) = (SELECT max(partition_date) FROM days) AS is_current
FROM runs GROUP BY email, {values}, run"""


SNAPSHOT_HISTORY_LOAD_SQL = _history_load_sql()
CUSTOMER_HISTORY_VERSIONS_SQL = _history_versions_sql()
