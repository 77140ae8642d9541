"""Reading published snapshot lines, including lines that cannot be read."""

import datetime as dt

from horizonlog.operators.quality import log_law_violations

HEADER = ",".join(["email", "first_order_date", "latest_order_date", "lifetime_spend",
                   "lifetime_order_cnt", "lifetime_aov"]
                  + [f"{k}_{n}_days" for n in (30, 60, 90, 120, 150, 180, 365)
                     for k in ("spend", "freq", "aov")])
TAIL = ",".join(["1.0", "1", "1.0"] * 7)


def _line(email, first="2024-01-01", latest="2024-02-01", spend="10.5", orders="2",
          aov="5.25"):
    return ",".join([email, first, latest, spend, orders, aov, TAIL])


def _lines(spark, files):
    rows = []
    for path, body in files.items():
        for i, text in enumerate([HEADER] + body):
            rows.append((path, i + 1, text))
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


# Made-up published lines, some deliberately broken.
DAY1 = "customer_log/partition_date=2024-09-30/a.csv"
DAY2 = "customer_log/partition_date=2024-12-30/b.csv"
DAY2_OLD = "customer_log/partition_date=2024-12-30/b (1).csv"


def test_law_checks_flag_a_broken_log(spark):
    cols = ["email", "first_order_date", "latest_order_date", "lifetime_order_cnt"] + \
        [f"freq_{n}_days" for n in (30, 60, 90)] + ["first_day_order"]
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [("fine", d1, d2, 3, 1, 2, 3, True),
            ("shrinks", d1, d2, 3, 2, 1, 1, True),
            ("too_many", d1, d2, 1, 1, 2, 2, True),
            ("gap", d1, d2, 2, None, 1, 1, True),
            ("zero", d1, d2, 1, 0, 1, 1, True),
            ("backwards", d2, d1, 1, 1, 1, 1, True)]
    log = spark.createDataFrame(rows, cols)
    got = sorted((r.email, r.rule) for r in log_law_violations(log, (30, 60, 90)).collect())
    assert got == [("backwards", "dates"), ("gap", "null_chain"), ("shrinks", "freq_monotone"),
                   ("too_many", "freq_le_lifetime"), ("zero", "mature_min_one")]
