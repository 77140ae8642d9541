"""Customer-value models trained and applied with Spark.

* BG/NBD repeat-purchase model (Fader, Hardie & Lee, 2005): maximum
  likelihood over customers compressed to distinct (x, t_x, T) groups. Each
  task adds up its groups' log-likelihoods per Arrow batch, and a Nelder-Mead
  search on the driver moves the four parameters, scoring all
  candidate points of an iteration in one job. The conditional expectation
  needs a Gauss hypergeometric series, evaluated per Arrow batch.
* First-year spend from first-30-day behaviour: gradient-boosted trees.
* Churn in the next 90 days: gradient-boosted trees over customers as they were
  known on past published days, labelled with later line items.
* RFM segments: k-means on scaled, log-transformed recency, frequency and
  monetary value, segments numbered by mean monetary value.

Feature tables are written once to the shared checkpoint folder so that
iterative training never recomputes the customer log.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.functions.calendar import date_lit, to_date_value
from horizonlog.operators.analytics import rfm_base
from horizonlog.operators.cohorts import customer_orders
from horizonlog.operators.metrics import customer_log, known_lines
from horizonlog.operators.prepare import customer_lines
from horizonlog.operators.snapshots import published_days
from horizonlog.session import materialize

log = logging.getLogger("horizonlog.models")

# --- BG/NBD ---------------------------------------------------------------------


def bgnbd_inputs(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Per customer: x repeat days, t_x (last - first) and T (as_of - first)."""
    days = (customer_orders(raw)
            .where(F.col("first_day").isNotNull() & (F.col("first_day") <= date_lit(as_of)))
            .select("email", "first_day").distinct())
    per = days.groupBy("email").agg(F.count(F.lit(1)).alias("n"),
                                    F.min("first_day").alias("d0"),
                                    F.max("first_day").alias("d1"))
    return per.select("email", (F.col("n") - 1).cast("int").alias("x"),
                      F.datediff("d1", "d0").cast("int").alias("t_x"),
                      F.datediff(date_lit(as_of), "d0").cast("int").alias("t_age"))


def bgnbd_log_likelihood(params, x, t_x, t_age) -> np.ndarray:
    """Per-customer BG/NBD log-likelihood, vectorised with numpy."""
    r, alpha, a, b = params
    x, t_x, t_age = (np.asarray(v, dtype=float) for v in (x, t_x, t_age))
    # x counts days, so log-gamma differences come from one short table of sums of logs
    i = np.arange(x.max(initial=0))
    ratios = np.concatenate([[0.0], np.cumsum(np.log(r + i) + np.log(b + i) - np.log(a + b + i))])
    base = ratios[x.astype(int)] + r * math.log(alpha)
    alive = -(r + x) * np.log(alpha + t_age)
    with np.errstate(divide="ignore", invalid="ignore"):
        dropped = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1.0, 1e-300))
                           - (r + x) * np.log(alpha + t_x), -np.inf)
    return base + np.logaddexp(alive, dropped)


def _total_log_likelihood(groups: DataFrame, points: np.ndarray) -> np.ndarray:
    """Sum of log-likelihoods at several parameter points in one job.

    Each task scores its rows at every point (numpy over Arrow batches) and
    returns one partial sum per point; the driver adds those few numbers.
    """
    params = [tuple(float(v) for v in np.exp(p)) for p in points]

    def partial_sums(batches):
        totals = np.zeros(len(params))
        for pdf in batches:
            n = pdf["n"].to_numpy(dtype=float)
            for i, prm in enumerate(params):
                totals[i] += float(np.sum(n * bgnbd_log_likelihood(
                    prm, pdf["x"], pdf["t_x"], pdf["t_age"])))
        yield pd.DataFrame({"pid": np.arange(len(params)), "ll": totals})

    rows = groups.mapInPandas(partial_sums, "pid long, ll double").collect()
    out = np.zeros(len(params))
    for row in rows:
        out[row["pid"]] += row["ll"]
    return np.array([v if math.isfinite(v) else -math.inf for v in out])


def fit_bgnbd(inputs: DataFrame, max_iter: int = 400, tol: float = 1e-10) -> dict:
    """Maximum-likelihood r, alpha, a, b (Nelder-Mead in log space)."""
    groups = (inputs.groupBy("x", "t_x", "t_age").agg(F.count(F.lit(1)).alias("n"))
              .persist())
    mean_age = groups.agg((F.sum(F.col("t_age") * F.col("n")) / F.sum("n")).alias("m")).first()["m"]
    start = np.log([1.0, max(float(mean_age or 1.0), 1.0), 1.0, 1.0])
    simplex = np.vstack([start] + [start + 0.7 * np.eye(4)[i] for i in range(4)])
    values = -_total_log_likelihood(groups, simplex)
    iteration = 0
    for iteration in range(max_iter):
        order = np.argsort(values)
        simplex, values = simplex[order], values[order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = simplex[:-1].mean(axis=0)
        worst = simplex[-1]
        candidates = np.vstack([centroid + (centroid - worst),          # reflect
                                centroid + 2.0 * (centroid - worst),    # expand
                                centroid + 0.5 * (centroid - worst),    # contraction outside
                                centroid - 0.5 * (centroid - worst)])   # contraction inside
        fr, fe, fo, fi = -_total_log_likelihood(groups, candidates)
        if fr < values[0]:
            new, fnew = (candidates[1], fe) if fe < fr else (candidates[0], fr)
        elif fr < values[-2]:
            new, fnew = candidates[0], fr
        elif fr < values[-1] and fo <= fr:
            new, fnew = candidates[2], fo
        elif fi < values[-1]:
            new, fnew = candidates[3], fi
        else:
            shrunk = simplex[0] + 0.5 * (simplex[1:] - simplex[0])
            simplex = np.vstack([simplex[0], shrunk])
            values = np.concatenate([[values[0]], -_total_log_likelihood(groups, shrunk)])
            continue
        simplex[-1], values[-1] = new, fnew
    else:
        groups.unpersist()
        raise RuntimeError(f"the BG/NBD fit did not settle in {max_iter} iterations")
    best = simplex[int(np.argmin(values))]
    groups.unpersist()
    log.info("BG/NBD fit after %d iterations", iteration + 1)
    r, alpha, a, b = (float(v) for v in np.exp(best))
    return {"r": r, "alpha": alpha, "a": a, "b": b, "log_likelihood": float(-np.min(values))}


def hyp2f1(a, b, c, z, tol: float = 1e-13):
    """Gauss hypergeometric series 2F1(a, b; c; z) for |z| < 1, vectorised.

    Terms are added until what is left of every series is below ``tol`` of its sum.
    """
    a, b, c, z = (np.asarray(v, dtype=float) for v in (a, b, c, z))
    term = np.ones(np.broadcast(a, b, c, z).shape)
    total = term.copy()
    if not np.all(np.abs(z) < 1):
        raise ValueError("the series needs |z| < 1")
    for j in itertools.count():
        term = term * (a + j) * (b + j) / ((c + j) * (j + 1.0)) * z
        total = total + term
        if np.isnan(total).any():
            raise ArithmeticError("the hypergeometric series is not a number")
        # later terms shrink at least by this ratio once it is below one
        ratio = np.abs((a + j + 1) * (b + j + 1) / ((c + j + 1) * (j + 2.0)) * z)
        ratio = np.maximum(ratio, np.abs(z))
        if np.all((ratio < 1) & (np.abs(term) <= tol * (1 - ratio) * np.abs(total))):
            break
    return total


def bgnbd_expected(params: dict, x, t_x, t_age, horizon: float) -> np.ndarray:
    """E[purchases in (T, T + horizon] | x, t_x, T] under fitted parameters."""
    r, alpha, a, b = params["r"], params["alpha"], params["a"], params["b"]
    x, t_x, t_age = (np.asarray(v, dtype=float) for v in (x, t_x, t_age))
    z = horizon / (alpha + t_age + horizon)
    series = hyp2f1(r + x, b + x, a + b + x - 1.0, z)
    share = np.exp((r + x) * np.log((alpha + t_age) / (alpha + t_age + horizon)))
    numerator = (a + b + x - 1.0) / (a - 1.0) * (1.0 - share * series)
    with np.errstate(divide="ignore", invalid="ignore"):
        dropout = np.where(x > 0, a / (b + x - 1.0)
                           * np.exp((r + x) * np.log((alpha + t_age) / (alpha + t_x))), 0.0)
    return numerator / (1.0 + dropout)


def bgnbd_expected_purchases(raw: DataFrame, as_of=DEFAULT_RUN_DATE,
                             horizon: int = 90) -> DataFrame:
    """Fit BG/NBD and predict each customer's purchases in the next ``horizon`` days."""
    inputs = materialize(bgnbd_inputs(raw, as_of), "bgnbd")
    params = fit_bgnbd(inputs)

    @F.pandas_udf(T.DoubleType())
    def expected(x: pd.Series, t_x: pd.Series, t_age: pd.Series) -> pd.Series:
        return pd.Series(bgnbd_expected(params, x, t_x, t_age, float(horizon)))

    return inputs.select("email", "x", "t_x", "t_age",
                         expected("x", "t_x", "t_age").alias(f"expected_{horizon}"))


# --- first-year spend -------------------------------------------------------------

CLV_FEATURES = ["spend_30_days", "freq_30_days", "aov_30_days"]


def clv_features(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Customers mature for 30 days, with their first-30-day measures."""
    log = customer_log(raw, as_of).where(F.col("spend_30_days").isNotNull())
    return log.select("email", "first_order_date", "spend_30_days",
                      F.col("freq_30_days").cast("double").alias("freq_30_days"),
                      F.coalesce(F.col("aov_30_days"), F.lit(0.0)).alias("aov_30_days"),
                      "spend_365_days")


def clv_model(seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=CLV_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="spend_365_days", maxIter=40,
                       maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def clv_365_prediction(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Predicted first-year spend of customers between 30 and 365 days old."""
    features = materialize(clv_features(raw, as_of), "clv")
    model = clv_model().fit(features.where(F.col("spend_365_days").isNotNull()))
    young = features.where(F.col("spend_365_days").isNull())
    return model.transform(young).select(
        "email", "first_order_date", "spend_30_days",
        F.col("freq_30_days").cast("int").alias("freq_30_days"),
        F.col("prediction").alias("predicted_spend_365_days"))


# --- churn ---------------------------------------------------------------------------

CHURN_FEATURES = ["log_recency", "log_tenure", "log_order_days", "log_recent_days", "log_pace",
                  "log_spend", "log_lines"]


def customers_on_days(raw: DataFrame, days: list[dt.date], as_of=DEFAULT_RUN_DATE,
                      window: int = 90) -> DataFrame:
    """Every customer as known at the end of each day, and whether they left.

    Features use only lines ordered and received by that day. ``churned`` is 1
    when no line received before ``as_of`` was ordered in the ``window`` days
    after it. Lines are first reduced to calendar days, so a customer with very
    many lines stays a small group. Features are logarithms in steps of a tenth, so
    customers who differ little are equal.
    """
    received = F.to_date("ingested_at")
    facts = (customer_lines(known_lines(raw, as_of))
             .groupBy("email", "order_day", F.greatest("order_day", received).alias("known_day"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
             # of the rows of one order day, the first known stands for the day in counts
             .withColumn("counts", F.col("known_day") == F.min("known_day").over(
                 Window.partitionBy("email", "order_day"))))
    ordered, known = F.col("order_day"), F.col("known_day")

    def follows(day):
        return (ordered > day) & (ordered <= F.date_add(day, window))

    per_day = facts.withColumn("day", F.explode(F.filter(
        F.array(*[F.lit(d) for d in days]), lambda d: (known <= d) | follows(d))))
    day, past = F.col("day"), F.col("known_day") <= F.col("day")
    customers = per_day.groupBy("email", "day").agg(
        F.min(F.when(past, ordered)).alias("first_day"),
        F.max(F.when(past, ordered)).alias("last_day"),
        F.count_if(past & F.col("counts")).alias("order_days"),
        F.count_if(past & F.col("counts") & (ordered > F.date_sub(day, 2 * window)))
        .alias("recent_days"),
        F.sum(F.when(past, F.col("lines"))).alias("lines"),
        F.sum(F.when(past, F.col("revenue"))).alias("spend"),
        F.max(follows(day).cast("int")).alias("stayed")).where("first_day IS NOT NULL")

    def graded(value):
        return F.round(value, 1)

    tenure = graded(F.log1p(F.datediff("day", "first_day")))
    # amounts beyond any real spend must not reach the optimiser as infinities
    spend = F.least(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0)), F.lit(1e12))
    return customers.select(
        "email", "day", graded(F.log1p(F.datediff("day", "last_day"))).alias("log_recency"),
        tenure.alias("log_tenure"), graded(F.log("order_days")).alias("log_order_days"),
        graded(F.log1p("recent_days")).alias("log_recent_days"),
        graded(F.log(F.col("order_days") / (F.expm1(tenure) + window))).alias("log_pace"),
        graded(F.log1p(spend)).alias("log_spend"), graded(F.log1p("lines")).alias("log_lines"),
        (1.0 - F.col("stayed")).alias("churned"))


def churn_model(seed: int = 5) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="churned", weightCol="customers",
                      maxIter=20, maxDepth=4, stepSize=0.2, seed=seed)])


def alike(examples: DataFrame) -> DataFrame:
    """One row for all examples with equal features and outcome; ``customers`` counts them."""
    return (examples.groupBy(*CHURN_FEATURES, "churned")
            .agg(F.count(F.lit(1)).cast("double").alias("customers")))


def fit_churn(examples: DataFrame):
    """Learn from every example. Those alike are passed once, with their number as weight.

    Training goes over its rows a hundred times, and their number levels off as
    customers become more.
    """
    return churn_model().fit(materialize(alike(examples), "churn-examples"))


def churn_holdout(examples: DataFrame) -> dict:
    """Mean log loss on the latest day, of a model of the other days and of their churn rate."""
    last = examples.agg(F.max("day")).first()[0]
    train = examples.where(F.col("day") < F.lit(last))
    test = examples.where(F.col("day") == F.lit(last))
    rate = train.agg(F.avg("churned")).first()[0]

    def loss(p):
        p = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
        return F.avg(-F.log(F.when(F.col("churned") == 1, p).otherwise(1 - p)))

    scored = fit_churn(train).transform(test)
    row = scored.agg(F.count(F.lit(1)).alias("customers"),
                     loss(_churn_probability()).alias("model"),
                     loss(F.lit(rate)).alias("constant")).first()
    return {"day": last, **row.asDict()}


def _churn_probability():
    return F.get(vector_to_array("probability"), 1)


def churn_prediction(raw: DataFrame, log_lines: DataFrame, as_of=DEFAULT_RUN_DATE,
                     window: int = 90) -> DataFrame:
    """Probability that each customer places no order in ``window`` days from ``as_of``.

    Learns from customers as they were known on past published days whose next
    ``window`` days are over. Without such a day, or when all their customers
    did the same, the probability is their churn rate (NULL without any).
    """
    run_day = to_date_value(as_of)
    published = [r.partition_date for r in published_days(log_lines).collect()]   # one row a day
    past = [d for d in published if d + dt.timedelta(window + 1) <= run_day]
    today = run_day - dt.timedelta(1)
    table = materialize(customers_on_days(raw, [*past, today], as_of, window), "churn")
    examples = table.where(F.col("day") < F.lit(today))
    current = table.where(F.col("day") == F.lit(today))
    outcomes = examples.groupBy("day").agg(F.avg("churned").alias("rate"),
                                           F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    churned = sum(r.rate * r.n for r in outcomes)
    customers = sum(r.n for r in outcomes)
    if not 0 < churned < customers:
        rate = churned / customers if customers else None
        return current.select("email", F.lit(rate).cast("double").alias("churn_probability"))
    if any(0 < r.rate < 1 for r in outcomes[:-1]):
        log.info("churn, mean log loss on the held-out day: %s", churn_holdout(examples))
    return fit_churn(examples).transform(current).select(
        "email", _churn_probability().alias("churn_probability"))


# --- RFM segments ----------------------------------------------------------------------

def rfm_features(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    base = rfm_base(raw, as_of)
    return base.select("*",
                       F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0)))
                       .alias("f_recency"),
                       F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
                       (F.signum("monetary") * F.log1p(F.abs("monetary"))).alias("f_monetary"))


def rfm_kmeans_segments(raw: DataFrame, as_of=DEFAULT_RUN_DATE, k: int = 4,
                        seed: int = 11) -> DataFrame:
    """k-means segments on scaled log RFM; segment 1 has the highest mean spend."""
    features = materialize(rfm_features(raw, as_of), "rfm-segments")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    clustered = pipeline.fit(features).transform(features)
    # k rows: each cluster's mean monetary value decides its segment number.
    means = (clustered.groupBy("cluster").agg(F.avg("monetary").alias("m"))
             .orderBy(F.desc("m"), "cluster").collect())
    numbering = F.create_map(*[x for i, row in enumerate(means)
                               for x in (F.lit(row["cluster"]), F.lit(i + 1))])
    return clustered.select("email", F.col("recency_days").cast("int").alias("recency_days"),
                            F.col("frequency").cast("int").alias("frequency"), "monetary",
                            numbering[F.col("cluster")].cast("int").alias("segment"))
