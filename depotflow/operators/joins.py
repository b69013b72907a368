"""Skew-resistant joins and time slicing for data with hot keys, such as the hub stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_DAY, epoch_seconds
from depotflow.operators.keyed import union_batches


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    ways: int = 8,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup with one row per key, salting each key into ``ways`` buckets.

    ``salt_columns`` are columns of ``df`` that vary within a key. Salting also gives each side its
    own shuffle, which adaptive query execution needs to split any partitions that remain skewed.
    """
    # A non-nullable salt avoids an inferred null filter below the join, which would prevent shuffle reuse.
    salted_df = df.withColumn(
        "salt", F.coalesce(F.pmod(F.hash(*salt_columns), F.lit(ways)), F.lit(0))
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(ways - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def join_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, like a window but without shuffling a whole key to one task.

    Each key is salted into up to 64 buckets by ``salt_columns``. Aggregates are replicated only to
    non-empty buckets, so small keys add no overhead. Keys that are null or fail ``having`` are dropped.
    """
    salted_df = df.withColumn("salt", F.hash(*salt_columns).bitwiseAND(63))
    totals_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, salt))").alias("salts"))
        .filter(having)
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda salt: F.getbit("salts", salt) == 1
    )
    return salted_df.join(
        totals_df.withColumn("salt", F.explode(used_salts)).drop("salts"),
        [*keys, "salt"],
    ).drop("salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int = 1 << 18
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key is definitely not in ``keys_df`` and possible matches.

    Each key sets three bits in one 64-bit word, and ``words`` caps the broadcast size regardless of
    the key count. The false positive rate is about 1% at four keys per word and approaches 100% as
    the filter saturates. The key columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_index = F.expr(f"pmod({hash_sql} >> 18, {words}) AS _word")
    bitmask = F.expr(
        " | ".join(f"(1L << int({hash_sql} >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.select("*", word_index).join(bloom_df, "_word", "left")
    might_match = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return probed_df.filter(~might_match).drop("_word", "_bits"), probed_df.filter(
        might_match
    ).drop("_word", "_bits")


def assign_time_slices(
    df: DataFrame,
    time_column: str,
    before_s: int = 0,
    after_s: int = 0,
    slice_s: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add each row's epoch ``second`` and time ``slice``, replicating rows into neighbouring slices as padding.

    Each slice is padded with rows from up to ``before_s`` seconds before it and ``after_s`` after it,
    with ``at_home`` set to false. A window that stays within those bounds can then be partitioned by
    slice, so no single task processes a key's full history.
    """
    first_slice, own_slice, last_slice = (
        F.floor((F.col("second") + offset) / slice_s)
        for offset in (-after_s, 0, before_s)
    )
    return (
        df.withColumn("second", epoch_seconds(time_column))
        .withColumn(
            "slice",
            (
                F.explode(F.sequence(first_slice, last_slice))
                if before_s or after_s
                else own_slice
            ),
        )
        .withColumn("at_home", F.col("slice") == own_slice)
    )


def join_nearest(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within_s: int,
) -> DataFrame:
    """As-of join each left row to the right row with the same key that is nearest in time.

    Ties go to the earlier row. The right columns are null if there is no match within ``within_s`` seconds.
    Both sides are unioned and sorted by time, which avoids generating candidate pairs.
    """
    value_columns = [name for name in right_df.columns if name not in keys]
    probe_df = left_df.withColumn("at", F.col(left_time))
    lookup_df = right_df.dropna(subset=list(keys)).select(
        *keys, F.col(right_time).alias("at"), F.struct(*value_columns).alias("offers")
    )
    timeline_df = union_batches(
        [
            assign_time_slices(probe_df, "at"),
            assign_time_slices(lookup_df, "at", within_s, within_s),
        ]
    )

    slice_window = Window.partitionBy(*keys, "slice").orderBy("at")
    neighbours_df = timeline_df.withColumns(
        {
            "earlier": F.last("offers", ignorenulls=True).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "later": F.expr("lead(offers) IGNORE NULLS").over(slice_window),
        }
    ).filter(F.col("offers").isNull())

    event_time = F.col("at")
    tolerance = F.make_dt_interval(secs=F.lit(within_s))
    gap_before = event_time - F.col("earlier")[right_time]
    gap_after = F.col("later")[right_time] - event_time
    nearest = F.when(
        gap_before <= F.least(gap_after, tolerance), F.col("earlier")
    ).when(gap_after <= tolerance, F.col("later"))
    return neighbours_df.withColumn("nearest", nearest).select(
        *left_df.columns, "nearest.*"
    )
