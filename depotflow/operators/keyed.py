"""Key-based operations: deduplication, upserts and key conflict checks before an append.

Each task deduplicates its own rows before the shuffle, so even a hot key shuffles only
one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def last_write_wins(
    batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row for each key, as ordered by the ``order_by`` columns.

    Spark runs the rank filter as a window group limit before and after the shuffle. This handles
    hot keys as well as ``max_by`` does, and is faster because rows are not packed into structs.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        batch_df.withColumn("_place", F.row_number().over(latest_first_window))
        .filter("_place = 1")
        .drop("_place")
    )


def full_outer_join_by_key(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, renaming the other columns to ``old_<name>`` and ``new_<name>``.

    ``is_old`` and ``is_new`` are true where that side has the key, and null otherwise.
    Both sides must have one row per key.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        select_exprs = (
            f"`{name}`" if name in keys else f"`{name}` AS `{prefix}_{name}`"
            for name in df.columns
        )
        return df.selectExpr(*select_exprs, f"true AS is_{prefix}")

    return prefix_columns(existing_df, "old").join(
        prefix_columns(batch_df, "new"), list(keys), "full_outer"
    )


def split_by_key(
    existing_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into (unmatched, matched) rows by whether their key is in ``keys_df``."""
    return existing_df.join(keys_df, keys_df.columns, "left_anti"), existing_df.join(
        keys_df, keys_df.columns, "left_semi"
    )


def build_upserted_rows(
    matched_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row that ``merge_by_key`` produces for each batch key, given the existing rows in ``matched_df``.

    ``matched_df`` is read only if the batch is missing columns or ``version_columns`` is set.
    """
    if unknown_columns := set(batch_df.columns) - set(matched_df.columns):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
    if missing_columns := [
        name for name in matched_df.columns if name not in batch_df.columns
    ]:
        batch_df = batch_df.join(
            matched_df.select(*keys, *missing_columns), list(keys), "left"
        )
    if version_columns:
        candidates_df = union_batches(
            [matched_df, batch_df.withColumn("_is_new", F.lit(True))]
        )
        batch_df = last_write_wins(
            candidates_df, keys, [*version_columns, "_is_new"]
        ).drop("_is_new")
    return batch_df


def merge_by_key(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``existing_df`` after upserting ``batch_df``, which must have one row per key.

    New keys are inserted. For existing keys, columns present in the batch are overwritten,
    even with null, and other columns are preserved. No rows are deleted.

    With ``version_columns``, a batch row never replaces an existing row with a higher version, so
    batches can be applied in any order. An existing row with a null version is always replaced.
    """
    unmatched_df, matched_df = split_by_key(existing_df, batch_df.select(*keys))
    return unmatched_df.unionByName(
        build_upserted_rows(matched_df, batch_df, keys, version_columns)
    ).select(*existing_df.columns)


def summarize_batch_keys(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    position_columns: Sequence[str],
) -> DataFrame:
    """Return each batch key with its ``batch_rows`` count, ``already_stored`` flag and first position."""
    key_stats_df = batch_df.groupBy(*keys).agg(
        F.count("*").alias("batch_rows"),
        F.min(F.struct(*position_columns)).alias("first"),
    )
    return key_stats_df.join(
        existing_df.select(*keys, F.lit(True).alias("found")), list(keys), "left"
    ).select(
        *keys,
        "batch_rows",
        F.col("found").isNotNull().alias("already_stored"),
        "first.*",
    )


def find_key_conflicts(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    position_columns: Sequence[str],
) -> DataFrame:
    """Return the keys that would violate the primary key if the batch were appended as is."""
    return summarize_batch_keys(batch_df, existing_df, keys, position_columns).filter(
        F.col("already_stored") | (F.col("batch_rows") > 1)
    )


def flag_duplicates(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    position_columns: Sequence[str],
) -> DataFrame:
    """Add a ``reason``: null for the first row of each new key, otherwise ``repeated_key`` or ``already_stored``.

    ``position_columns`` must uniquely identify a row. The flags are joined back on position rather
    than on the key, so a heavily duplicated key does not skew the join.
    """
    first_occurrences_df = summarize_batch_keys(
        batch_df, existing_df, keys, position_columns
    ).select(*position_columns, "already_stored")
    already_stored = F.col("already_stored")
    reason = F.when(already_stored.isNull(), "repeated_key").when(
        already_stored, "already_stored"
    )
    return batch_df.join(first_occurrences_df, list(position_columns), "left").select(
        *batch_df.columns, reason.alias("reason")
    )
