"""horizonlog: customer lifetime-value snapshots on Apache Spark.

The package turns raw shop line items (every business value as text) into one
row per customer with lifetime spend, order count and average order value, and
the same measures over each customer's first 30 to 365 days. It publishes the
result as a date-partitioned CSV snapshot table that is safe to rerun, reads
published snapshots back, and runs the surrounding data-quality, cohort,
streaming and modelling jobs.

Everything is expressed with the DataFrame / Spark SQL API so that Catalyst
and AQE plan the work; Python runs inside Spark tasks only where no built-in
expression exists (Unicode normalisation, a hypergeometric series).
"""

from horizonlog.config import HORIZONS, DEFAULT_RUN_DATE

__all__ = ["HORIZONS", "DEFAULT_RUN_DATE"]
__version__ = "0.1.0"
