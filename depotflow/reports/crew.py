"""Reports on bus operators, based on the dispatch assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import clock_hour, am_pm_label
from depotflow.functions.counts import sum_where
from depotflow.functions.dates import month_start
from depotflow.functions.labels import (
    EARLY,
    RATED_STATUSES,
    LATE,
    ON_TIME,
    normalize_arrival_status,
    block_number,
    operator_key,
)
from depotflow.operators.graphs import assign_component_leaders
from depotflow.operators.proximity import build_single_edit_edges
from depotflow.reports.calls import DUTY_KEY
from depotflow.session import checkpoint, repartition_evenly


def _with_operator_key(operators: DataFrame, column: str = "driver") -> DataFrame:
    return operators.withColumn(column, operator_key("operator_name")).filter(
        F.trim("operator_name") != ""
    )


def operator_double_booking(operators: DataFrame) -> DataFrame:
    """Find operators assigned to two or more buses in the same AM or PM shift."""
    assignments = F.array_sort(F.collect_set(F.concat_ws(":", "bus", "block")))
    return (
        _with_operator_key(operators)
        .groupBy("driver", "service_date", "time_of_day")
        .agg(
            F.size(F.collect_set("bus")).cast("bigint").alias("buses"),
            F.array_join(assignments, ",").alias("assignments"),
        )
        .filter(F.col("buses") > 1)
    )


def operator_work_streaks(operators: DataFrame) -> DataFrame:
    """Compute each operator's days worked, shifts and longest streak of consecutive days (earliest on a tie)."""
    work_days = (
        _with_operator_key(operators)
        .groupBy("driver", "service_date")
        .agg(F.collect_set("time_of_day").alias("shifts"))
    )
    day_rank = F.row_number().over(Window.partitionBy("driver").orderBy("service_date"))
    streaks = (
        work_days.withColumn("streak", F.unix_date("service_date") - day_rank)
        .groupBy("driver", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("service_date").alias("start"),
            F.sum(F.size("shifts")).alias("shifts"),
            F.count_if(
                F.array_contains("shifts", "AM") & F.array_contains("shifts", "PM")
            ).alias("double_days"),
        )
    )
    return streaks.groupBy("driver").agg(
        F.sum("days").alias("days_worked"),
        F.sum("shifts").alias("shifts"),
        F.sum("double_days").alias("double_days"),
        F.max("days").cast("int").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("streak_start"),
    )


def operator_punctuality(operators: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute each operator's monthly on-time percentage, joining calls on bus, date and shift."""
    join_keys = ["bus", "service_date", "time_of_day"]
    status = normalize_arrival_status("on_time_status")
    shift = am_pm_label(clock_hour("scheduled_arrival_time"))
    calls = arrivals.withColumns({"bus": F.col("vehicle"), "time_of_day": shift})
    return (
        calls.groupBy(*join_keys, "on_time_status")
        .count()
        .join(
            _with_operator_key(operators).select("driver", *join_keys).distinct(),
            join_keys,
        )
        .groupBy("driver", month_start("service_date").alias("month_start"))
        .agg(
            sum_where(status.isin(*RATED_STATUSES), "count").alias("arrivals"),
            sum_where(status == EARLY, "count").alias("early"),
            sum_where(status == LATE, "count").alias("late"),
        )
        .filter(F.col("arrivals") > 0)
        .withColumn(
            "on_time_pct",
            100
            * (F.col("arrivals") - F.col("early") - F.col("late"))
            / F.col("arrivals"),
        )
    )


def block_day_summary(
    arrivals: DataFrame, block_riders: DataFrame, operators: DataFrame
) -> DataFrame:
    """Summarize each duty's punctuality, hand count and number of operators.

    The three tables format a block as ``O_2``, ``2`` and ``O2``. Each is reduced to one row per duty
    before the final joins, so join fan-out cannot inflate the counts.
    """
    call_counts = arrivals.groupBy(*DUTY_KEY, "vehicle", "on_time_status").count()
    duties = call_counts.groupBy(*DUTY_KEY).agg(
        F.sum("count").alias("scheduled"),
        sum_where(normalize_arrival_status("on_time_status") == ON_TIME, "count").alias(
            "on_time"
        ),
        F.count_distinct("vehicle").alias("buses"),
    )
    operator_counts = (
        arrivals.select(*DUTY_KEY, F.col("vehicle").alias("bus"))
        .distinct()
        .withColumn("block", F.replace("block_id", F.lit("_")))
        .join(
            operators.select("service_date", "block", "bus", "operator_name"),
            ["service_date", "block", "bus"],
        )
        .groupBy(*DUTY_KEY)
        .agg(F.count_distinct("operator_name").alias("drivers"))
    )
    return (
        duties.join(operator_counts, list(DUTY_KEY), "left")
        .withColumn("block_number", block_number("block_id"))
        .join(block_riders, ["service_date", "route", "block_number"], "left")
        .select(
            *DUTY_KEY,
            "scheduled",
            "on_time",
            "buses",
            "block_number",
            "riders",
            "drivers",
        )
        .fillna({"drivers": 0})
    )


def operator_name_clusters(operators: DataFrame) -> DataFrame:
    """Cluster names connected by single-character edits and map each to its cluster's most frequent spelling."""
    spellings = checkpoint(
        _with_operator_key(operators, "spelling")
        .groupBy("spelling")
        .agg(F.count("*").alias("assignments"))
    )
    nodes = spellings.withColumn("node", F.col("spelling"))
    clusters = assign_component_leaders(
        nodes,
        build_single_edit_edges(repartition_evenly(spellings), "spelling"),
        "spelling",
        "assignments",
    )
    return clusters.withColumnsRenamed(
        {"leader": "person_name", "size": "person_spellings"}
    )
