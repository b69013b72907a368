"""Operations on half-open spans of wall-clock time.

Spans are first split into days or time slices, so a window partition never holds a key's full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions import ColumnOrName, as_column
from depotflow.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from depotflow.operators.keyed import union_batches

# Hierarchical time index: a slice is a level-0 cell, and each parent has 64 children. The levels cover any timestamp.
_LEVEL_BITS, _LAST_PLACE, _LEVELS = 6, 63, 8


def last_instant(end: ColumnOrName) -> Column:
    """Return the last microsecond of a span whose ``end`` is exclusive."""
    return as_column(end) - F.expr("INTERVAL 1 MICROSECOND")


def split_by_day(spans_df: DataFrame, start: str, end: str) -> DataFrame:
    """Split each span into one row per ``service_date`` it overlaps, bounded by ``since`` and ``until``.

    Open-ended, empty and reversed spans produce no rows.
    """
    epoch_days = F.sequence(
        F.unix_date(F.col(start).cast("date")),
        F.unix_date(last_instant(end).cast("date")),
    )
    day = F.date_from_unix_date("day_no")
    return (
        spans_df.filter(F.col(end) > F.col(start))
        .withColumn("day_no", F.explode(epoch_days))
        .withColumns(
            {
                "service_date": day,
                "since": F.greatest(start, day.cast("timestamp_ntz")),
                "until": F.least(end, F.date_add(day, 1).cast("timestamp_ntz")),
            }
        )
        .drop("day_no")
    )


def trim_overlaps(daily_spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fresh_since``, the start of the part of each daily span not covered by the key's earlier spans.

    The spans from ``fresh_since`` to ``until`` are disjoint and have the same union as the input
    spans. ``opens_day`` flags the first span per key and day.
    """
    day_window = Window.partitionBy(*keys, "service_date").orderBy("since", "until")
    max_previous_end = F.max("until").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_spans_df.withColumn("covered_to", max_previous_end)
        .withColumns(
            {
                "fresh_since": F.least(F.greatest("since", "covered_to"), "until"),
                "opens_day": F.isnull("covered_to"),
            }
        )
        .drop("covered_to")
    )


def join_latest_covering_span(
    points_df: DataFrame,
    spans_df: DataFrame,
    key: str,
    time_column: str,
    start: str,
    end: str,
    slice_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add to each point the latest ``start`` among its key's spans that contain ``time_column``, or null if none do.

    Points and spans are bucketed into slices of ``slice_s`` seconds. A long span is decomposed into
    a few progressively coarser cells, which are expanded only to slices that contain a point. A
    thousand-year span therefore costs a few hundred rows, and overlapping spans never produce point-span pairs.
    """
    first_slice, last_slice, point_slice = (
        F.floor(epoch_seconds(column) / slice_s) for column in (start, end, time_column)
    )
    spans_df = spans_df.filter(F.isnotnull(key) & (F.col(end) > F.col(start)))
    spans_df = spans_df.select(
        key, start, end, first_slice.alias("first"), last_slice.alias("last")
    )
    probe_df = points_df.withColumn("slice", point_slice)
    cells_df = _decompose_into_cells(spans_df).select(key, "level", "cell", start)
    boundaries_df = spans_df.select(
        key,
        F.explode(F.array_distinct(F.array("first", "last"))).alias("slice"),
        F.struct(start, end).alias("span"),
    )
    leaf_slices_df = cells_df.filter("level = 0").select(
        key, F.col("cell").alias("slice"), start
    )
    propagated_df = _propagate_to_slices(
        cells_df.filter("level > 0"), probe_df, key, start
    )

    # Within a slice, a point's window frame contains all span rows, while a span row's frame is empty.
    span_window = (
        Window.partitionBy(key, "slice")
        .orderBy("is_point")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_matches = F.filter(
        "partly",
        lambda span: (span[start] <= F.col(time_column))
        & (F.col(time_column) < span[end]),
    )
    return (
        union_batches([probe_df, boundaries_df, leaf_slices_df, propagated_df])
        .withColumn("is_point", (F.isnull(start) & F.isnull("span")).cast("int"))
        .withColumns(
            {
                "wholly": F.max(start).over(span_window),
                "partly": F.collect_list("span").over(span_window),
            }
        )
        .filter("is_point = 1")
        .select(
            *points_df.columns,
            F.greatest("wholly", F.array_max(boundary_matches[start])).alias(start),
        )
    )


def _decompose_into_cells(spans_df: DataFrame) -> DataFrame:
    """Cover the slices strictly between ``first`` and ``last`` with a minimal set of (``level``, ``cell``) rows."""

    def build_range_sql(low: str, high: str) -> str:
        return f"IF({low} <= {high}, sequence({low}, {high}), array())"

    first_cell, last_cell = (
        f"shiftright({name}, {_LEVEL_BITS} * level)" for name in ("first", "last")
    )
    # Each level emits the cells that share a parent with either endpoint. Higher levels cover the rest.
    leading_cells = build_range_sql(
        f"{first_cell} + 1", f"least({first_cell} | {_LAST_PLACE}, {last_cell} - 1)"
    )
    trailing_cells = build_range_sql(
        f"greatest({last_cell} & ~{_LAST_PLACE}, ({first_cell} | {_LAST_PLACE}) + 1)",
        f"{last_cell} - 1",
    )
    levels_df = spans_df.selectExpr(
        "*", f"explode(sequence(0, {_LEVELS - 1})) AS level"
    ).filter(f"{first_cell} < {last_cell}")
    return levels_df.selectExpr(
        "*", f"explode(concat({leading_cells}, {trailing_cells})) AS cell"
    )


def _propagate_to_slices(
    cells_df: DataFrame, points_df: DataFrame, key: str, start: str
) -> DataFrame:
    """Propagate each coarse cell's latest ``start`` to every ``slice`` in it that contains a point."""
    return (
        points_df.groupBy(key, F.shiftright("slice", _LEVEL_BITS).alias("block"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(slice & {_LAST_PLACE})))").alias("used"))
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_LEVELS - 1))))
        .withColumn("cell", F.expr(f"shiftright(block, {_LEVEL_BITS} * (level - 1))"))
        .join(
            cells_df.groupBy(key, "level", "cell").agg(F.max(start).alias(start)),
            [key, "level", "cell"],
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_LAST_PLACE))))
        .filter("getbit(used, place) = 1")
        .select(
            key,
            (F.shiftleft("block", _LEVEL_BITS) + F.col("place")).alias("slice"),
            start,
        )
    )
