"""Models learned from each flight's final state, scored on later flights.

Features come only from the latest row's schedule: airline, departure and
arrival airport, and the hour, month and weekday of the scheduled departure
(``local_departure``, else ``created_at``).  Flights scheduled before the
cut-off date train the model and the others are scored.  Both models are
fitted from grouped aggregates over the training rows, which Spark computes
across partitions; a fitted model is one number per category of a few
bounded features, applied to the scored rows as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.functions.timeparts import scheduled_departure
from snaptrail.plans.flights import latest_state

CUTOFF = "2025-01-01 00:00:00"
CATEGORICAL = ["airline_code", "departure_airport", "arrival_airport"]
CALENDAR = ["dep_hour", "dep_month", "dep_weekday"]
MISSING = "(missing)"


def schedule_features(flights: DataFrame) -> DataFrame:
    """Latest rows with a key, their schedule features and whether they train (before the cut-off)."""
    latest = latest_state(flights).where(F.col(KEY).isNotNull())
    sched = scheduled_departure()
    return latest.select(
        KEY,
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORICAL],
        F.hour(sched).cast("double").alias("dep_hour"),
        F.month(sched).cast("double").alias("dep_month"),
        F.dayofweek(sched).cast("double").alias("dep_weekday"),
        "delay_mins",
        "arrival_status",
        (sched < F.lit(CUTOFF).cast("timestamp_ntz")).alias("is_training"),
        sched.isNotNull().alias("has_schedule"),
    )


# Additive median effects: the groupings fitted in turn, the shrinkage of a
# group's effect towards 0 (effect * n / (n + SHRINK)) and the passes.
DELAY_EFFECTS = ["airline_code", "dep_hour", "dep_month"]
SHRINK = 20.0
PASSES = 2


def _lookup(effects: dict[str, dict], feature: str):
    table = effects.get(feature)
    if not table:
        return F.lit(0.0)
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.coalesce(F.create_map(*pairs)[F.col(feature)], F.lit(0.0))


def _prediction(base: float, effects: dict[str, dict]):
    total = F.lit(float(base))
    for feature in effects:
        total = total + _lookup(effects, feature)
    return total


def fit_delay_effects(train: DataFrame) -> tuple[float, dict[str, dict]]:
    """Median of the labels plus shrunken median effects of each grouping, backfitted.

    Each step is one grouped ``percentile_approx`` over the training rows, so
    fitting is distributed; the model itself is one number per category of a
    handful of bounded features.
    """
    # Without training rows the model predicts 0.
    base = float(train.agg(F.percentile_approx("label", 0.5, 10_000)).first()[0] or 0)
    effects: dict[str, dict] = {}
    for _ in range(PASSES):
        for feature in DELAY_EFFECTS:
            others = {f: t for f, t in effects.items() if f != feature}
            residual = F.col("label") - _prediction(base, others)
            rows = (
                train.groupBy(feature)
                .agg(F.percentile_approx(residual, 0.5, 10_000).alias("m"), F.count(F.lit(1)).alias("n"))
                .collect()
            )
            effects[feature] = {r[feature]: r["m"] * r["n"] / (r["n"] + SHRINK) for r in rows if r[feature] is not None}
    return base, effects


def delay_prediction_model(flights: DataFrame) -> DataFrame:
    """Predicted final arrival delay (minutes) for flights scheduled from the cut-off on.

    An additive model of median effects, fitted to minimise absolute error,
    which suits the strongly right-skewed delays better than a mean.
    """
    data = schedule_features(flights)
    train = (
        data.where(F.col("is_training") & F.col("delay_mins").isNotNull())
        .select(*DELAY_EFFECTS, F.col("delay_mins").cast("double").alias("label"))
        .checkpoint()
    )
    base, effects = fit_delay_effects(train)
    score = data.where(~F.col("is_training") & F.col("has_schedule"))
    return score.select(KEY, _prediction(base, effects).cast("double").alias("predicted_delay"))


# Cancellation odds: groupings combined and the pseudo-count pulling a small
# group's rate towards the overall rate.
CANCEL_FEATURES = ["airline_code", "dep_hour", "dep_month"]
PSEUDO_COUNT = 50.0


def fit_cancellation_odds(train: DataFrame) -> tuple[float, dict[str, dict]]:
    """Overall cancellation rate and, per grouping, each category's log rate ratio to it.

    Rates are smoothed, ``(cancelled + c * prior) / (flights + c)``; each
    grouping is one grouped count, so fitting is distributed and the model is
    one number per category.
    """
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    prior = min(max(float(overall), 1e-6), 1 - 1e-6)
    effects: dict[str, dict] = {}
    for feature in CANCEL_FEATURES:
        rows = train.groupBy(feature).agg(F.sum("label").alias("y"), F.count(F.lit(1)).alias("n")).collect()
        table = {}
        for r in rows:
            if r[feature] is None:
                continue
            rate = (r["y"] + PSEUDO_COUNT * prior) / (r["n"] + PSEUDO_COUNT)
            table[r[feature]] = math.log(rate / prior)
        effects[feature] = table
    return prior, effects


def cancellation_risk_model(flights: DataFrame) -> DataFrame:
    """Probability that a flight scheduled from the cut-off on ends cancelled (status ``CX``).

    Smoothed per-category cancellation rates combined as independent odds
    ratios (naive Bayes), turned into a probability with the logistic function.
    """
    data = schedule_features(flights)
    label = F.when(F.col("arrival_status") == "CX", 1.0).otherwise(0.0)
    train = data.where(F.col("is_training")).select(*CANCEL_FEATURES, label.alias("label")).checkpoint()
    prior, effects = fit_cancellation_odds(train)
    score = data.where(~F.col("is_training") & F.col("has_schedule"))
    logit = F.lit(math.log(prior / (1 - prior)))
    for feature in CANCEL_FEATURES:
        logit = logit + _lookup(effects, feature)
    return score.select(KEY, (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).cast("double").alias("cancel_probability"))
