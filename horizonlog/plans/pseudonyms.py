"""Copy the tables for outside analysts, with a lasting pseudonym for every email.

A pseudonym is a keyed hash (HMAC-SHA256) of the email. With one secret, an email has
the same pseudonym in both tables and in every copy, under all its spellings. Without
the secret, nobody can test a guessed email against it.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonlog.functions.csvline import first_csv_field, first_raw_field
from horizonlog.functions.parsing import has_text
from horizonlog.operators.quality import folded
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA
from horizonlog.sources.tables import read_line_items, read_log_file_lines, table_path

PSEUDONYM_PATTERN = "^[0-9a-f]{64}$"


class EmailsLeft(RuntimeError):
    """A copy made for outsiders still holds emails."""


def pseudonym(email, secret: str) -> Column:
    """64 letters and digits in place of an email; NULL and blank ones stay as they are."""
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def hashed(emails: pd.Series) -> pd.Series:
        names = {e: hmac.digest(key, folded(e).encode("utf-8"), hashlib.sha256).hex()
                 for e in emails.dropna().unique()}
        return emails.map(names).astype(object).where(emails.notna(), None)

    return F.when(has_text(email), hashed(email)).otherwise(email)


def _published_email() -> Column:
    """The email of a published file line; headers and empty lines have none."""
    return F.when((F.col("line_no") > 1) & (F.col("line") != ""), first_csv_field("line"))


def share_tables(spark: SparkSession, tables_dir: str, target_dir: str, secret: str) -> DataFrame:
    """Write both tables to ``target_dir`` with pseudonyms; returns the shared line items.

    ``line_items.parquet`` has ``customer`` in place of ``email``. In
    ``log_file_lines.parquet`` only the first field of customer lines changes. Neither
    may exist yet. No row is moved between tasks. Both copies are read again, and
    ``EmailsLeft`` is raised if a field holds anything but a pseudonym.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    columns = ["customer" if c == "email" else c for c in RAW_LINE_ITEM_SCHEMA.names]
    items_path = table_path(target_dir, "line_items")
    (read_line_items(spark, tables_dir).withColumn("customer", pseudonym(F.col("email"), secret))
     .select(*columns).write.mode("errorifexists").parquet(items_path))

    lines = read_log_file_lines(spark, tables_dir)
    rest = F.expr("substring(line, length(raw_email) + 1)")
    (lines.withColumns({"email": _published_email(), "raw_email": first_raw_field("line")})
     .withColumn("customer", pseudonym(F.col("email"), secret))
     .withColumn("line", F.when(has_text("email"), F.concat("customer", rest))
                 .otherwise(F.col("line")))
     .select(*lines.columns).write.mode("errorifexists")
     .parquet(table_path(target_dir, "log_file_lines")))

    shared = spark.read.parquet(items_path)
    for name, customers in (
            ("line_items", shared.select("customer")),
            ("log_file_lines", read_log_file_lines(spark, target_dir)
             .select(_published_email().alias("customer")))):
        if not customers.where(has_text("customer")
                               & ~F.col("customer").rlike(PSEUDONYM_PATTERN)).isEmpty():
            raise EmailsLeft(f"{name} in {target_dir} still has emails")
    return shared
