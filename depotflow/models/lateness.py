"""Probability that a bus will be late at its next stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.labels import RATED_STATUSES, LATE, normalize_arrival_status
from depotflow.models.holdout import find_holdout_start
from depotflow.reports.calls import CALL_KEY, duty_window, previous_non_null, with_delay

DELAY_STEP_S, DELAY_BANDS = 15, 80
AHEAD_STEP_S, AHEAD_BANDS = 600, 6
FEATURE_COLUMNS = ("delay_band", "at_layover", "ahead_band")

# Smoothing strength: with this many calls, a feature combination's own rate has the same weight as its prior.
PRIOR_CALLS = 10


def late_arrival_classifier(arrivals: DataFrame) -> DataFrame:
    """Return the prediction ``p_late`` and the label ``is_late`` for each rated call in the latest 20% of days.

    The features are the bus's last observed delay, the scheduled time since that observation, and
    whether the stop has a scheduled layover. The prediction is the late rate for the same feature
    combination on earlier days, smoothed toward the rates of coarser groups when the combination is rare.
    """
    calls = _build_features(arrivals)
    is_test = F.col("service_date") >= F.lit(find_holdout_start(arrivals))
    # Safe to broadcast: bucketing limits this to about a thousand rows regardless of the input size.
    probabilities = F.broadcast(_estimate_late_probabilities(calls.filter(~is_test)))
    return (
        calls.filter(is_test)
        .join(probabilities, list(FEATURE_COLUMNS))
        .select(*CALL_KEY, "is_late", "p_late")
    )


def _bucketize(seconds: Column, step_s: int, num_buckets: int) -> Column:
    """Return the bucket index of ``seconds``, clamped between 0 and ``num_buckets`` - 1, or -1 for null."""
    bucket = F.least(
        F.greatest(F.floor(seconds / step_s), F.lit(0)), F.lit(num_buckets - 1)
    )
    return F.when(seconds.isNull(), -1).otherwise(bucket)


def _build_features(arrivals: DataFrame) -> DataFrame:
    status = normalize_arrival_status("on_time_status")
    scheduled = F.col("scheduled_s")
    history = with_delay(arrivals).withColumns(
        {
            "last_delay_s": previous_non_null("delay_s", duty_window()),
            "ahead_s": scheduled
            - previous_non_null(
                F.when(F.col("delay_s").isNotNull(), scheduled), duty_window()
            ),
        }
    )
    has_layover = F.col("scheduled_departure_time") != F.col("scheduled_arrival_time")
    return history.filter(status.isin(*RATED_STATUSES)).select(
        *CALL_KEY,
        (status == LATE).alias("is_late"),
        _bucketize(F.col("last_delay_s"), DELAY_STEP_S, DELAY_BANDS).alias(
            "delay_band"
        ),
        F.coalesce(has_layover, F.lit(False)).alias("at_layover"),
        _bucketize(F.col("ahead_s"), AHEAD_STEP_S, AHEAD_BANDS).alias("ahead_band"),
    )


def _estimate_late_probabilities(train_df: DataFrame) -> DataFrame:
    """Estimate ``p_late`` for every feature combination, including those not seen in training."""
    feature_grid = (
        train_df.sparkSession.range(-1, DELAY_BANDS, numPartitions=1)
        .toDF("delay_band")
        .withColumn("at_layover", F.explode(F.lit([False, True])))
        .withColumn(
            "ahead_band", F.explode(F.sequence(F.lit(-1), F.lit(AHEAD_BANDS - 1)))
        )
    )
    rates = (
        train_df.unionByName(feature_grid, allowMissingColumns=True)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.count("is_late").alias("calls"),
            F.count_if("is_late").alias("late"),
            F.lit(0.5).alias("p_late"),
        )
    )
    for depth in range(len(FEATURE_COLUMNS) + 1):
        window = Window.partitionBy(*FEATURE_COLUMNS[:depth])
        late_count = F.sum("late").over(window)
        call_count = F.sum("calls").over(window)
        rates = rates.withColumn(
            "p_late",
            (late_count + PRIOR_CALLS * F.col("p_late")) / (call_count + PRIOR_CALLS),
        )
    return rates.select(*FEATURE_COLUMNS, "p_late")
