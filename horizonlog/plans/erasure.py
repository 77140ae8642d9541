"""Erase customers from the line items and from all published snapshot days.

A person may be stored under several spellings of one email. Spellings are compared
folded: without outer white space, in one Unicode form and in lower case. Both
tables are written anew without the customers' rows; the given ones stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonlog.functions.csvline import first_csv_field
from horizonlog.functions.parsing import is_blank
from horizonlog.operators.quality import fold_email
from horizonlog.session import materialize
from horizonlog.sources.snapshot_files import PARTITION_SEGMENT
from horizonlog.sources.tables import read_line_items, read_log_file_lines, table_path


class CustomersLeft(RuntimeError):
    """A table that was written without some customers still holds them."""


def line_item_owners(lines: DataFrame) -> DataFrame:
    """Line items with the ``owner`` and the ``day`` they are reported under."""
    return lines.withColumns({"owner": F.col("email"), "day": F.col("partition_date")})


def file_line_owners(lines: DataFrame) -> DataFrame:
    """File lines with the ``owner`` in their first field; headers and empty lines have none."""
    owner = F.when((F.col("line_no") > 1) & (F.col("line") != ""), first_csv_field("line"))
    return lines.withColumns({
        "owner": owner, "day": F.regexp_extract("file_path", PARTITION_SEGMENT, 1)})


def matching_spellings(owned: DataFrame, emails: list[str]) -> DataFrame:
    """Distinct ``owner`` values that fold to one of ``emails``; blank ones never do.

    Each distinct spelling is folded once, however many rows have it.
    """
    wanted = owned.sparkSession.createDataFrame([(e,) for e in emails], "email string") \
        .where(~is_blank("email")).select(fold_email("email").alias("folded")).distinct()
    spellings = owned.where(~is_blank("owner")).select("owner").distinct()
    return (spellings.withColumn("folded", fold_email("owner"))
            .join(wanted, "folded", "left_semi").select("owner"))


def erase_customers(spark: SparkSession, tables_dir: str, target_dir: str,
                    emails: list[str]) -> DataFrame:
    """Write both tables to ``target_dir`` without the customers; returns what went.

    ``target_dir`` then holds ``line_items.parquet`` and ``log_file_lines.parquet``, which
    must not exist yet. All other rows are unchanged, repeats, headers and line
    numbers included. The written tables are searched again, and ``CustomersLeft``
    is raised if any spelling is found. Returns ``erased_rows`` and ``kept_rows`` per
    ``table_name`` and ``partition_date`` that had rows of these customers.
    """
    reports = []
    for name, read, with_owner in (("line_items", read_line_items, line_item_owners),
                                   ("log_file_lines", read_log_file_lines, file_line_owners)):
        table = read(spark, tables_dir)
        owned = with_owner(table)
        spellings = materialize(matching_spellings(owned, emails), "spellings")
        owned.join(spellings, "owner", "left_anti").select(*table.columns) \
            .write.mode("errorifexists").parquet(table_path(target_dir, name))

        written = with_owner(read(spark, target_dir))
        if not matching_spellings(written, emails).isEmpty():
            raise CustomersLeft(f"{name} in {target_dir} still has rows of erased customers")
        erased = owned.join(spellings, "owner", "left_semi").groupBy("day") \
            .agg(F.count("*").alias("erased_rows"))
        kept = written.groupBy("day").agg(F.count("*").alias("kept_rows"))
        reports.append(erased.join(kept, "day", "left").select(
            F.lit(name).alias("table_name"), F.col("day").alias("partition_date"), "erased_rows",
            F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows")))
    return reports[0].unionByName(reports[1])


# Reference SQL (DuckDB) for one email whose spellings differ in case and outer white space.
ERASED_EMAIL = "orders@wholesale-desk.example"
CUSTOMER_DATA_ERASURE_SQL = f"""
WITH owned AS (
  SELECT 'line_items' AS table_name, partition_date, email AS owner FROM line_items
  UNION ALL
  SELECT 'log_file_lines', regexp_extract(file_path, 'partition_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1),
         CASE WHEN line_no > 1 THEN string_split(line, ',')[1] END FROM log_file_lines)
SELECT table_name, partition_date,
       COUNT(*) FILTER (WHERE lower(trim(owner)) = '{ERASED_EMAIL}') AS erased_rows,
       COUNT(*) FILTER (WHERE lower(trim(owner)) IS DISTINCT FROM '{ERASED_EMAIL}') AS kept_rows
FROM owned GROUP BY ALL HAVING erased_rows > 0"""
