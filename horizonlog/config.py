"""Constants shared by every job."""

from __future__ import annotations

# Horizons, in days after a customer's first order, reported by the customer log.
HORIZONS: tuple[int, ...] = (30, 60, 90, 120, 150, 180, 365)

# Run date the table runners use when none is given: the day after the last
# order day the shop's exports cover, so the snapshot is labelled 2024-12-30.
DEFAULT_RUN_DATE = "2024-12-31"

# Characters removed from both ends of raw text before it is read.
OUTER_WHITESPACE = " \t\n\r\f\u000b"

# Money is summed exactly at this decimal type and published as double.
MONEY_SUM_TYPE = "decimal(38,18)"
