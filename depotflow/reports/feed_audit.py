"""Read-only audits of the data that the feed loads would miss, drop or change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.dates import as_date_column, month_start
from depotflow.layouts.feeds import ARRIVAL_FEED, WRITE_ORDER, Feed, with_write_order
from depotflow.operators.days import (
    FIRST_REPORT_DAY,
    loaded_dates,
    find_missing_dates,
    with_load_order,
)
from depotflow.operators.joins import salted_join
from depotflow.operators.keyed import full_outer_join_by_key
from depotflow.schemas import LINE_KEY, STOP_COUNTS


def missing_days_plan(
    feed: Feed,
    stored: DataFrame,
    start: date = FIRST_REPORT_DAY,
    end: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Return the dates that the feed's next load will request, with their load order (newest first)."""
    missing_days = with_load_order(
        find_missing_dates(stored, feed.table.day_column, start, end, force)
    )
    return missing_days.select(
        F.lit(feed.name).alias("feed"), F.col("day").alias("missing_date"), "load_order"
    )


def list_rejects(feed: Feed, rejected: DataFrame) -> DataFrame:
    """Return the distinct rejected lines, each with its invalid column and reject reason."""
    return rejected.select(
        F.lit(feed.name).alias("feed"), *LINE_KEY, "bad_column", "reason"
    ).distinct()


def reload_change_log(feed: Feed, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that a forced reload of ``lines`` would ``insert``, ``update`` or leave ``stale``.

    A stored row is stale if its day has a report but its key no longer appears in any report.
    """
    keys = feed.table.keys
    value_columns = [name for name in feed.table.columns if name not in keys]
    is_old, is_new = F.col("is_old"), F.col("is_new")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(f"old_{name}", f"new_{name}"), name)
            for name in value_columns
        ),
    )
    change_type = F.when(is_old.isNull(), "insert").when(
        is_new & (changed_columns != ""), "update"
    )
    # One row per calendar day, so it is safe to broadcast.
    report_dates = F.broadcast(loaded_dates(lines, "report_date"))
    return (
        full_outer_join_by_key(
            stored, feed.winners(feed.check(lines).good).drop(*LINE_KEY), keys
        )
        .join(
            report_dates,
            as_date_column(stored, feed.table.day_column) == F.col("day"),
            "left",
        )
        .withColumn(
            "change_type",
            change_type.when(is_new.isNull() & F.col("day").isNotNull(), "stale"),
        )
        .filter(F.col("change_type").isNotNull())
        .select(
            *keys,
            "change_type",
            F.when(F.col("change_type") == "update", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def half_loaded_days(feed: Feed, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Find days that count as loaded but are missing keys from the feed. Only a forced reload completes them."""
    keys = list(feed.table.keys)
    day = as_date_column(stored, feed.table.day_column).alias("day")
    # One row per calendar day, so it is safe to broadcast. The join then drops other days before any shuffle.
    daily_counts = F.broadcast(
        stored.groupBy(day).agg(F.count("*").alias("stored_rows"))
    )
    feed_keys = feed.check(lines).good.select(*keys, day).join(daily_counts, "day")
    return (
        feed_keys.groupBy(*keys)
        .agg(F.max("stored_rows").alias("stored_rows"))
        .join(
            stored.select(*keys, F.lit(True).alias("is_stored")).hint("merge"),
            keys,
            "left",
        )
        .groupBy(F.lit(feed.name).alias("feed"), day, "stored_rows")
        .agg(
            F.count("*").alias("feed_keys"),
            F.count_if(F.isnull("is_stored")).alias("missing_keys"),
        )
        .filter(F.col("missing_keys") > 0)
        .withColumnRenamed("day", "service_date")
    )


def arrival_key_collisions(lines: DataFrame) -> DataFrame:
    """Find key collisions where the load drops arrivals because two stops share a block and scheduled time.

    The stop is not part of the key, so only ``kept_stop`` is written to the table.
    """
    keys = ARRIVAL_FEED.table.keys
    valid_lines = with_write_order(ARRIVAL_FEED.check(lines).good)
    distinct_lines = (
        valid_lines.select(*keys, *WRITE_ORDER, "stop")
        .distinct()
        .withColumn("key_hash", F.xxhash64(*keys))
    )
    # Most keys have one line, so counting hashes is a cheap prefilter. A hash collision only adds an extra candidate.
    duplicate_hashes = (
        distinct_lines.groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return (
        salted_join(distinct_lines, duplicate_hashes, ["key_hash"], WRITE_ORDER)
        .groupBy(*keys)
        .agg(
            F.count_distinct("stop").alias("stops"),
            F.count("*").alias("lines"),
            F.max_by("stop", F.struct(*WRITE_ORDER)).alias("kept_stop"),
        )
        .filter(F.col("stops") > 1)
    )


def ignored_corrections(feed: Feed, lines: DataFrame) -> DataFrame:
    """Count, per day, the keys whose latest report differs from the earliest one, which a batch load keeps.

    ``max_days_later`` is the longest delay of such a correction. The feed's streaming job applies these corrections.
    """
    keys = feed.table.keys
    value_struct = F.struct(*(name for name in feed.table.columns if name not in keys))
    versions = with_write_order(feed.check(lines).good)
    return (
        versions.groupBy(*keys)
        .agg(
            F.max_by(value_struct, F.struct(*WRITE_ORDER)).alias("kept"),
            F.max_by(value_struct, F.struct(*LINE_KEY)).alias("latest"),
            F.date_diff(F.max("report_date"), F.min("report_date")).alias("days_later"),
        )
        .filter(F.col("kept") != F.col("latest"))
        .groupBy(
            F.lit(feed.name).alias("feed"),
            as_date_column(versions, feed.table.day_column).alias("service_date"),
        )
        .agg(
            F.count("*").alias("corrected_keys"),
            F.max("days_later").alias("max_days_later"),
        )
    )


def feed_delivery_profile(feed: Feed, lines: DataFrame) -> DataFrame:
    """Profile duplicates and late data per report. The largest ``max_days_late`` is the lookback a reload needs."""
    projected = feed.project(lines)
    days_late_expr = F.date_diff(
        "report_date", as_date_column(projected, feed.table.day_column)
    )
    days_late = F.col("days_late")
    return (
        projected.groupBy(*LINE_KEY, days_late_expr.alias("days_late"))
        .count()
        .groupBy(F.lit(feed.name).alias("feed"), "report_date")
        .agg(
            F.sum("count").alias("rows_landed"),
            F.count("*").alias("lines"),
            F.count_if(days_late > 0).alias("late_lines"),
            F.count_if(days_late < 0).alias("ahead_lines"),
            F.count_if(days_late.isNull()).alias("undated_lines"),
            F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
        )
    )


def route_coverage_gaps(
    df: DataFrame, table_name: str, route_column: str, day_column: str
) -> DataFrame:
    """Find date gaps per route, which the table-level missing date check cannot detect."""
    route_days = df.select(
        F.col(route_column).cast("string").alias("route"),
        as_date_column(df, day_column).alias("day"),
    )
    next_day = F.lead("day").over(Window.partitionBy("route").orderBy("day"))
    return (
        route_days.dropna()
        .distinct()
        .withColumn("gap_days", F.date_diff(next_day, "day") - 1)
        .filter(F.col("gap_days") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "route",
            F.date_add("day", 1).alias("gap_start"),
            F.date_add("day", "gap_days").alias("gap_end"),
            "gap_days",
        )
    )


def approx_distinct_keys(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct keys, stops and bus days per month and overall, to size a door count backfill.

    HyperLogLog sketches are built once per month and merged for the overall row (``month_start`` null).
    At the default precision the standard error is under one percent.
    """
    columns_by_metric = {
        "count_keys": STOP_COUNTS.keys,
        "stops": ["stop"],
        "bus_days": ["vehicle", F.col("counted_at").cast("date")],
    }
    monthly_sketches = (
        lines.dropna(subset=list(STOP_COUNTS.keys))
        .groupBy(month_start("report_date").alias("month_start"))
        .agg(
            F.count("*").alias("rows_landed"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), precision_bits).alias(name)
                for name, columns in columns_by_metric.items()
            ),
        )
    )
    return monthly_sketches.rollup("month_start").agg(
        F.sum("rows_landed").alias("rows_landed"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in columns_by_metric
        ),
    )
