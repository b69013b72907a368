"""Audits of the three daily feeds against their target tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depotflow.layouts.feeds import ARRIVAL_FEED, FEEDS, Feed
from depotflow.operators.days import FIRST_REPORT_DAY
from depotflow.operators.keyed import union_batches
from depotflow.queries.inputs import LAST_REPORT_DAY, rehearsal
from depotflow.reports import feed_audit
from depotflow.schemas import (
    ARRIVAL_LINES,
    ARRIVALS,
    BLOCK_RIDERS,
    FERRY_RIDERS,
    RIDERSHIP_LINES,
    RUNTIMES,
    STOP_COUNTS,
)
from depotflow.session import run_concurrently
from depotflow.sources.tables import scan_table, scan_tables


def missing_days_plan(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_REPORT_DAY,
    end: date | None = LAST_REPORT_DAY,
    force: bool = False,
) -> DataFrame:
    """List the dates missing from each feed's target table, newest first.

    ``end=None`` means yesterday, as it does in the loads.
    """
    return union_batches(
        feed_audit.missing_days_plan(
            feed, scan_table(spark, data_dir, feed.table), start, end, force
        )
        for feed in FEEDS
    )


def feed_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine and return all invalid feed rows. With ``strict``, raise on any invalid row instead."""
    warehouse = rehearsal(spark, data_dir)

    def quarantine_rejects(feed: Feed) -> DataFrame:
        rejected = feed.check(scan_table(spark, data_dir, feed.lines)).rejected
        return feed_audit.list_rejects(
            feed, warehouse.set_aside(feed.name, rejected, strict)
        )

    return union_batches(
        run_concurrently(spark, *(partial(quarantine_rejects, feed) for feed in FEEDS))
    )


def reload_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that a forced arrivals reload would insert, update or leave stale."""
    source = scan_table(spark, data_dir, ARRIVAL_LINES)
    target = scan_table(spark, data_dir, ARRIVALS)
    return feed_audit.reload_change_log(ARRIVAL_FEED, source, target)


def half_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially loaded dates, which count as loaded but are missing rows from the source feed."""
    return union_batches(
        feed_audit.half_loaded_days(
            feed, *scan_tables(spark, data_dir, feed.lines, feed.table)
        )
        for feed in FEEDS
    )


def arrival_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals that deduplication would drop because two stops share a block and scheduled time."""
    return feed_audit.arrival_key_collisions(scan_table(spark, data_dir, ARRIVAL_LINES))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with later corrections that are ignored because even a forced reload uses the earliest report."""
    return union_batches(
        feed_audit.ignored_corrections(feed, scan_table(spark, data_dir, feed.lines))
        for feed in FEEDS
    )


def feed_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the duplicate and late-arriving rows in each daily report."""
    return union_batches(
        feed_audit.feed_delivery_profile(feed, scan_table(spark, data_dir, feed.lines))
        for feed in FEEDS
    )


def route_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing for an individual route, in each table that has a route column."""
    tables = [
        (spec, "route") for spec in (ARRIVALS, RUNTIMES, STOP_COUNTS, BLOCK_RIDERS)
    ]
    tables.append((FERRY_RIDERS, "route_id"))
    return union_batches(
        feed_audit.route_coverage_gaps(
            scan_table(spark, data_dir, spec), spec.name, route_column, spec.day_column
        )
        for spec, route_column in tables
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys, stops and bus-days in the door count feed, to size a backfill."""
    return feed_audit.approx_distinct_keys(scan_table(spark, data_dir, RIDERSHIP_LINES))
