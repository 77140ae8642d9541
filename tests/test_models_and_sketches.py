"""Approximate reports within their error bounds; models against simple baselines."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from horizonlog.operators import analytics, approx, metrics, models
from horizonlog.sources.tables import read_line_items, read_log_file_lines

AS_OF = "2024-12-31"


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_line_items(spark, sf001)


def test_weekly_customers_within_bounds(raw):
    exact = {r.week: r.customers for r in analytics.weekly_revenue(raw).collect()}
    got = approx.approx_weekly_customers(raw).collect()
    assert {r.week for r in got} == set(exact)
    for r in got:
        e = exact[r.week]
        assert abs(r.approx_customers - e) <= (0.05 * e if e >= 100 else 5)


def test_quantiles_are_values_near_their_rank(raw):
    log = metrics.customer_log(raw, AS_OF)
    spend = sorted(r.lifetime_spend for r in log.select("lifetime_spend").collect())
    aov = sorted(r.lifetime_aov for r in log.select("lifetime_aov").collect()
                 if r.lifetime_aov is not None)
    for r in approx.approx_lifetime_spend_quantiles(raw, AS_OF).collect():
        for values, q in ((spend, r.spend_q), (aov, r.aov_q)):
            n = len(values)
            target = math.ceil(r.p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sample_is_reproducible_and_sized(raw):
    log = metrics.customer_log(raw, AS_OF)
    n = log.count()
    a = approx.customer_sample_log(raw, AS_OF, 0.1, seed=3)
    b = approx.customer_sample_log(raw, AS_OF, 0.1, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    assert abs(len(rows_a) - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n)
    full = {r.email: r for r in log.collect()}
    for row in a.collect():
        assert row.lifetime_spend == full[row.email].lifetime_spend


def test_likelihood_equals_the_gamma_function_form():
    rows = [(0, 0, 30), (1, 10, 40), (5, 200, 365), (12, 700, 900)]
    r, alpha, a, b = params = (0.3, 12.0, 0.8, 2.5)
    g = math.gamma
    for (x, t_x, age), got in zip(rows, models.bgnbd_log_likelihood(params, *zip(*rows))):
        alive = g(a + b) * g(b + x) / g(b) / g(a + b + x) * (1 / (alpha + age)) ** (r + x)
        left = g(a + b) * g(a + 1) * g(b + x - 1) / g(a) / g(b) / g(a + b + x) \
            * (1 / (alpha + t_x)) ** (r + x) if x else 0.0
        assert math.isclose(got, math.log(g(r + x) / g(r) * alpha ** r * (alive + left)),
                            rel_tol=1e-10)


def _simulate(rng, n, r, alpha, a, b, horizon):
    """Customers drawn from the BG/NBD process (made up for the test)."""
    out = []
    for _ in range(n):
        lam = rng.gammavariate(r, 1.0 / alpha)
        p = rng.betavariate(a, b)
        t, last, x = 0.0, 0.0, 0
        while True:
            t += rng.expovariate(lam)
            if t > horizon:
                break
            x, last = x + 1, t
            if rng.random() < p:
                break
        out.append((x, int(last), horizon))
    return out


def test_fit_recovers_a_better_likelihood_than_truth(spark):
    rng = random.Random(11)
    truth = (0.5, 10.0, 1.5, 4.0)
    rows = _simulate(rng, 3000, *truth, horizon=300)
    df = spark.createDataFrame(rows, "x int, t_x int, t_age int")
    fit = models.fit_bgnbd(df)
    ll_truth = float(np.sum(models.bgnbd_log_likelihood(truth, *zip(*rows))))
    assert fit["log_likelihood"] >= ll_truth - 1e-6
    assert 0.2 < fit["r"] < 1.2
    e = models.bgnbd_expected(fit, np.array([0, 3]), np.array([0, 250]), np.array([300, 300]), 90)
    assert np.all(e >= 0) and e[1] > e[0]


def test_first_year_model_beats_the_mean(raw):
    feats = models.clv_features(raw, AS_OF).where(F.col("spend_365_days").isNotNull())
    key = F.abs(F.xxhash64("email")) % 5
    train, test = feats.where(key != 0), feats.where(key == 0)
    model = models.clv_model().fit(train)
    pred = model.transform(test).select("spend_365_days", "prediction").collect()
    mean = train.agg(F.avg("spend_365_days")).first()[0]
    err_model = sum((r.prediction - r.spend_365_days) ** 2 for r in pred)
    err_mean = sum((mean - r.spend_365_days) ** 2 for r in pred)
    assert err_model < err_mean


def test_segments_cover_everyone_in_order(raw):
    seg = models.rfm_kmeans_segments(raw, AS_OF, k=4)
    rows = seg.collect()
    assert len({r.email for r in rows}) == len(rows)
    means = {}
    for s in {r.segment for r in rows}:
        vals = [r.monetary for r in rows if r.segment == s]
        means[s] = sum(vals) / len(vals)
    assert sorted(means) == list(range(1, len(means) + 1))
    assert [means[s] for s in sorted(means)] == sorted(means.values(), reverse=True)


def test_churn_model_beats_the_constant_rate_on_a_later_day(raw):
    days = [dt.date(2023, 6, 30), dt.date(2023, 12, 31), dt.date(2024, 6, 30)]
    held_out = models.churn_holdout(models.customers_on_days(raw, days, AS_OF))
    assert held_out["day"] == days[-1] and held_out["customers"] > 5000
    assert held_out["model"] <= 0.9 * held_out["constant"]


def test_churn_scores_ignore_lines_from_the_run_date_on(spark, raw, sf001):
    log_lines = read_log_file_lines(spark, sf001)
    as_of = "2024-07-01"
    known = raw.where(F.to_date("ingested_at") < as_of)
    scores = [{r.email: r.churn_probability
               for r in models.churn_prediction(lines, log_lines, as_of).collect()}
              for lines in (raw, known)]
    customers = metrics.point_in_time_customer_log(raw, as_of).select("email").collect()
    assert scores[0].keys() == {r.email for r in customers} == scores[1].keys()
    assert all(0 <= p <= 1 and math.isclose(p, scores[1][email], abs_tol=1e-6)
               for email, p in scores[0].items())


def test_hypergeometric_series_is_summed_to_its_end():
    # 2F1(1, 1; 2; z) = -log(1 - z) / z
    z = np.array([0.1, 0.9, 0.999, 0.99999])
    assert np.allclose(models.hyp2f1(1.0, 1.0, 2.0, z), -np.log1p(-z) / z, rtol=1e-10)
    with pytest.raises(ValueError):
        models.hyp2f1(1.0, 1.0, 2.0, 1.0)


def test_churn_examples_alike_are_learned_from_once_by_weight(raw):
    examples = models.customers_on_days(raw, [dt.date(2023, 12, 31)], AS_OF).persist()
    once, twice = (models.alike(rows).agg(F.count("*"), F.sum("customers")).first()
                   for rows in (examples, examples.unionByName(examples)))
    assert once[1] == examples.count() > once[0]
    assert tuple(twice) == (once[0], 2 * once[1])
    examples.unpersist()
