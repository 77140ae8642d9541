"""Reading raw text values: order days, numbers, run dates.

Every rule is a built-in expression, so it stays inside whole-stage codegen
and behaves the same whether or not ANSI mode is on (only ``try_`` casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horizonlog.config import MONEY_SUM_TYPE, OUTER_WHITESPACE

# A calendar day, optionally followed by a time of day with optional fraction,
# and an optional offset, 'Z' or ' UTC' suffix. Only the day part is kept.
ORDER_DAY_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
    r"(?:Z|[+-]\d{2}:?\d{2}| UTC)?)?$"
)

# A plain or exponent-form decimal number; NaN, Infinity and symbols are not.
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

# A day written exactly as yyyy-MM-dd.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_outer(c) -> Column:
    """Remove white space from both ends (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def is_blank(c) -> Column:
    """True for NULL, '' and text made only of white space."""
    return F.coalesce(trim_outer(c) == F.lit(""), F.lit(True))


def has_text(c) -> Column:
    """True when the value has something besides white space."""
    return ~is_blank(c)


def parse_order_day(c) -> Column:
    """Order date text to the calendar day as written (offsets never move it).

    Accepts ``yyyy-MM-dd`` alone or followed by a time, fraction, offset or
    ``UTC``; impossible days and any other layout give NULL. A bare day (the
    common case) is checked by position and a strict date parse; only
    longer text goes through the regular expression.
    """
    text = trim_outer(c)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    bare = ((F.length(text) == 10) & (F.substring(text, 5, 1) == "-")
            & (F.substring(text, 8, 1) == "-"))
    return F.when(bare, day).when(text.rlike(ORDER_DAY_PATTERN), day)


def parse_iso_day(c) -> Column:
    """Text that is exactly a real ``yyyy-MM-dd`` day, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_number(c) -> Column:
    """Trimmed decimal or exponent-form text to double; anything else NULL.

    NaN, Infinity, currency symbols and type suffixes do not match the
    pattern; an exponent beyond the double range reads as an infinity.
    """
    text = trim_outer(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def unreadable(raw, parsed) -> Column:
    """A value that had text but could not be read."""
    return has_text(raw) & _col(parsed).isNull()


# Amounts from here on don't fit the exact type in number, so they are summed as doubles
# next to it. That leaves the sums of all other amounts exact.
HUGE_AMOUNT = 1e15


def money(c) -> Column:
    """A double amount widened to the exact type money is summed in; NULL if it is huge."""
    value = _col(c)
    return F.when(F.abs(value) < HUGE_AMOUNT, value).cast(MONEY_SUM_TYPE)


def huge_money(c) -> Column:
    """A double amount that ``money`` leaves out, else NULL."""
    value = _col(c)
    return F.when(F.abs(value) >= HUGE_AMOUNT, value)


def money_total(exact, huge) -> Column:
    """The double published for an exact sum and the sum of huge amounts; NULL without any."""
    exact = _col(exact).cast("double")
    return F.when(_col(huge).isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + _col(huge))


def money_sum(c) -> Column:
    """Sum of double amounts as double; exact, and so independent of their order, unless huge."""
    return money_total(F.sum(money(c)), F.sum(huge_money(c)))


# Amounts are summed exactly in millionths when they have at most this many
# decimals (almost every price times quantity); the rest as wide decimals.
MONEY_FAST_DECIMALS = 6
_MICROS = 10 ** MONEY_FAST_DECIMALS
_EXACT_DOUBLE_INT = float(2 ** 53)


def _micros_parts(c):
    value = _col(c)
    scaled = F.rint(value * F.lit(float(_MICROS)))
    fits = ((scaled / F.lit(float(_MICROS)) == value)
            & (F.abs(scaled) < F.lit(_EXACT_DOUBLE_INT)))
    return value, scaled, fits


def money_sum_parts(c, name: str) -> list:
    """Partial sums that give what ``money_sum(c)`` does but are cheap on raw rows.

    A double whose shortest decimal form has at most six decimals is summed
    as a whole number of millionths (a long); any other amount goes to a
    decimal sum. ``money_from_parts`` recombines them into one exact decimal; the
    sum of huge amounts stays in ``{name}_huge``.
    """
    value, scaled, fits = _micros_parts(c)
    return [F.sum(F.when(fits, scaled.cast("long"))).alias(f"{name}__micros"),
            F.sum(F.when(value.isNotNull() & ~fits, money(value))).alias(f"{name}__rest"),
            F.sum(huge_money(value)).alias(f"{name}_huge"),
            F.count(value).alias(f"{name}__n")]


def money_from_parts(name: str) -> Column:
    """The exact decimal sum from ``money_sum_parts`` (NULL when no amount)."""
    micros = F.coalesce(F.col(f"{name}__micros"), F.lit(0)).cast("decimal(20,0)") \
        / F.lit(_MICROS).cast("decimal(7,0)")
    rest = F.coalesce(F.col(f"{name}__rest"), F.lit(0).cast(MONEY_SUM_TYPE))
    return F.when(F.col(f"{name}__n") > 0, (micros + rest).cast(MONEY_SUM_TYPE))
