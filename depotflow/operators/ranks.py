"""Exact percentiles, exact-size samples and balanced range splits, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative count ``up_to`` and the group ``total`` to a histogram with frequency column ``n``."""
    group_window = Window.partitionBy(*keys).orderBy(value_column)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "up_to": F.sum("n").over(running_window),
            "total": F.sum("n").over(full_window),
        }
    )


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct value.

    Rows are counted before the shuffle, so the window size depends on the value's cardinality, not
    the group size: for example, at most 86,400 rows for seconds of a day.
    """
    return with_cumulative_counts(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("n"), *aggregates),
        keys,
        value_column,
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile, at rank ceil(total * percent / 100)."""
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col(value_column))
    )


def mean(value_column: str) -> Column:
    """Aggregate a histogram to its frequency-weighted mean."""
    return F.sum(F.col(value_column) * F.col("n")) / F.sum("n")


def lower_median(
    counts_df: DataFrame, keys: Sequence[str], value_column: str, bucket: Column
) -> DataFrame:
    """Return each group's lower median and ``rows`` count from the frequencies ``n`` of a high-cardinality value.

    ``bucket`` must be a coarse, non-decreasing function of the value. The first pass finds the median's
    bucket, and the second ranks only that bucket's values. Null keys and values are excluded.
    """
    # Applying the join's implied null filter up front lets both passes reuse one shuffle of ``counts_df``.
    not_null_filter = " AND ".join(f"`{key}` IS NOT NULL" for key in (*keys, "bucket"))
    bucketed_df = counts_df.withColumn("bucket", bucket).filter(not_null_filter)
    bucket_counts_df = with_cumulative_counts(
        bucketed_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n")), keys, "bucket"
    )
    median_bucket_df = bucket_counts_df.withColumn(
        "position", F.ceil(F.col("total") / 2) - (F.col("up_to") - F.col("n"))
    )
    median_bucket_df = median_bucket_df.filter(F.col("position").between(1, F.col("n")))
    median_bucket_df = median_bucket_df.select(
        *keys, "bucket", "position", F.col("total").alias("rows")
    )

    value_counts_df = (
        bucketed_df.groupBy(*keys, "bucket", value_column)
        .agg(F.sum("n").alias("n"))
        .join(median_bucket_df, [*keys, "bucket"])
    )
    ranked_df = with_cumulative_counts(value_counts_df, [*keys, "bucket"], value_column)
    is_median = (F.col("up_to") - F.col("position")).between(0, F.col("n") - 1)
    return ranked_df.filter(is_median).select(*keys, value_column, "rows")


def build_range_filters(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build filters that split ``df`` into at most ``num_ranges`` similarly sized ranges of a non-null column."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        sorted(
            set(df.select(F.percentile_approx(column, quantiles, 100)).first()[0] or [])
        )
        if quantiles
        else []
    )
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    one_in: int,
    seed: int,
    bucket_bits: int = 12,
) -> DataFrame:
    """Uniformly sample exactly ceil(n / ``one_in``) rows from each group of n rows.

    Selects the rows with the lowest seeded hash of ``id_columns``, which must be unique, so the result
    does not depend on row order. A histogram of hash buckets identifies the buckets that contain
    sampled rows, and only those are ranked, each independently. Adds ``total`` and ``drawn``.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_columns)
    hashed_df = df.withColumns(
        {"ticket": row_hash, "bucket": F.shiftright(row_hash, 64 - bucket_bits)}
    )
    sample_size = F.ceil(F.col("total") / one_in)
    quotas_df = build_histogram(hashed_df, keys, "bucket").select(
        *keys,
        "bucket",
        "total",
        sample_size.alias("drawn"),
        (sample_size - (F.col("up_to") - F.col("n"))).alias("quota"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy("ticket", *id_columns)
    )
    return (
        hashed_df.join(quotas_df.filter(F.col("quota") > 0), [*keys, "bucket"])
        .withColumn("place", rank_in_bucket)
        .filter(F.col("place") <= F.col("quota"))
        .select(*df.columns, "total", "drawn")
    )
