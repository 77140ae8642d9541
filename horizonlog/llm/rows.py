"""Carry rows through a computation whose column names may clash with theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_row"


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, to be selected next to those a computation needs."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias(_ROW)


def unpacked(df: DataFrame, *changed: str) -> list[Column]:
    """The columns of ``df`` again; those in ``changed`` from outside the packed row."""
    return [F.col(c) if c in changed else F.col(f"{_ROW}.`{c}`").alias(c) for c in df.columns]
