"""Splitting one comma-separated line into fields with built-in functions.

Fields are separated by commas outside double quotes; a field loses its quotes,
and quotes doubled inside them become one. The split is a single
``regexp_extract_all`` plus a ``transform`` over the resulting array, so it
runs inside the JVM for every line without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its separating comma: text without commas and quotes, and quoted
# stretches, which may hold commas, in any order. A quote that is never closed
# reaches to the end of the line. The line is matched with a comma put in front,
# so every match starts at a comma and none is empty; an empty first field is
# therefore never skipped. Repeats are possessive, so a long field needs no stack.
_FIELD = r'(?:[^",]++|"[^"]*+(?:"|$))*+'
CSV_FIELD_PATTERN = f",({_FIELD})"
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"|$)'


def unquote(field: Column) -> Column:
    """A field's text: quotes removed, and doubled quotes inside them undone."""
    plain = F.regexp_replace(F.regexp_replace(field, _QUOTED, "$1"), '""', '"')
    return F.when(field.contains('"'), plain).otherwise(field)


def first_raw_field(line) -> Column:
    """A line's first field, still quoted as written, whatever follows it."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(c, f"^({_FIELD})", 1)


def first_csv_field(line) -> Column:
    """The unquoted text of a line's first field, whatever follows it."""
    return unquote(first_raw_field(line))


def raw_csv_fields(line) -> Column:
    """Array of a comma-separated line's fields, still quoted as written.

    Unquote the fields you use with ``unquote(F.get(fields, i))``: a fixed
    number of indexed expressions stays inside whole-stage code generation,
    where a ``transform`` lambda over the array would be interpreted.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_PATTERN), 1)


def split_csv_line(line) -> Column:
    """Array of unquoted field texts of a comma-separated line."""
    return F.transform(raw_csv_fields(line), unquote)
