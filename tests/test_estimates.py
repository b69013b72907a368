"""Tests for approximate aggregates, sampling and models: row coverage, error bounds and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.models.demand_clusters import stop_demand_clusters
from depotflow.models.forecast import ridership_forecast
from depotflow.models.lateness import late_arrival_classifier
from depotflow.models.origin_destination import (
    ORIGINS_PER_CHUNK,
    origin_destination_fit,
)
from depotflow.models.uncounted import impute_uncounted_boardings
from depotflow.queries import feed_audits, models, reports
from depotflow.queries.sql import with_views
from depotflow.reports.calls import CALL_KEY, duty_window
from depotflow.reports.fleet import ride_check_sample
from depotflow.schemas import ARRIVALS, BLOCK_RIDERS, RUNTIMES, STOP_COUNTS
from depotflow.sources.tables import scan_table, scan_tables
from tests.compare import assert_same_rows, connect
from tests.frames import (
    create_dataframe,
    read_records,
    collect_records,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def sql(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(with_views(statement)).to_arrow_table()


def build_train_test_split_sql(source_sql):
    """Return SQL that adds an ``is_test`` flag for rows in the most recent 20% of service dates."""
    recency_rank = "dense_rank() OVER (ORDER BY service_date DESC)"
    return f"SELECT *, {recency_rank} <= ceil(count(DISTINCT service_date) OVER () / 5) AS is_test FROM ({source_sql})"


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT route, scheduled_s // 3600 AS hour, list(delay_s ORDER BY delay_s) AS delays
        FROM timed_calls WHERE delay_s IS NOT NULL GROUP BY GROUPING SETS ((route, hour), (hour))"""
    groups = {
        (row["route"], row["hour"]): row["delays"]
        for row in sql(data_dir, exact_sql).to_pylist()
    }
    for route, hour, arrivals, *quantiles in collect_sorted_rows(
        reports.approx_delay_quantiles(spark, data_dir)
    ):
        delays = groups.pop((route, hour))
        assert arrivals == len(delays) and quantiles == sorted(quantiles)
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            rank_error = min(
                abs(rank - prob * arrivals)
                for rank, delay in enumerate(delays, 1)
                if delay == quantile
            )
            assert rank_error <= 0.005 * arrivals + 1
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', report_date)::DATE AS month_start, count(*) AS rows_landed,
            count(DISTINCT (vehicle, route, stop, counted_at)) AS count_keys, count(DISTINCT stop) AS stops,
            count(DISTINCT (vehicle, counted_at::DATE)) AS bus_days
        FROM ridership_feed WHERE vehicle || route || stop || counted_at IS NOT NULL
        GROUP BY ROLLUP (month_start) ORDER BY month_start NULLS FIRST"""
    actual = collect_sorted_rows(feed_audits.approx_distinct_keys(spark, data_dir))
    for estimated, exact in zip(
        actual,
        (tuple(row.values()) for row in sql(data_dir, exact_sql).to_pylist()),
        strict=True,
    ):
        assert estimated[:2] == exact[:2] and estimated[2:] == pytest.approx(
            exact[2:], rel=0.05, abs=2
        )


def test_ride_check_samples_five_percent_of_each_stratum(spark, data_dir):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for run in read_records(data_dir, RUNTIMES):
        if (
            run["route"] is not None
            and run["endtime"]
            and run["endtime"] > run["starttime"]
        ):
            strata[run["route"], run["starttime"].date().replace(day=1)].add(
                tuple(run.values())
            )
    for *run, month, size, weight in collect_sorted_rows(
        reports.ride_check_sample(spark, data_dir)
    ):
        assert size == len(strata[run[1], month]) and weight == size / math.ceil(
            size / 20
        )
        sampled[run[1], month].append(tuple(run))
    for stratum, runs in strata.items():
        assert (
            len(sampled[stratum])
            == len(runs & set(sampled[stratum]))
            == math.ceil(len(runs) / 20)
        )


def test_ride_check_sample_is_deterministic_per_seed_and_unbiased(spark):
    rows = [
        (f"CC{route}", str(route), datetime(2024, 3, day), datetime(2024, 3, day, 1))
        for route, day in product(range(1000), range(1, 11))
    ]
    runs = create_dataframe(spark, RUNTIMES, rows)
    sample = collect_sorted_rows(ride_check_sample(runs, seed=1))
    assert (
        collect_sorted_rows(ride_check_sample(runs.repartition(5), seed=1))
        == sample
        != collect_sorted_rows(ride_check_sample(runs, seed=2))
    )
    draws_per_day = Counter(row[2] for row in sample)
    assert len(draws_per_day) == 10 and all(
        65 <= draws <= 135 for draws in draws_per_day.values()
    )


def test_lateness_is_predicted_for_every_labeled_call_in_test_set(
    spark, data_dirs, data_dir
):
    labeled_sql = f"FROM ({build_train_test_split_sql('FROM timed_calls')}) WHERE status IN ('on time', 'early', 'late')"
    actual = models.late_arrival_classifier(spark, data_dir).toArrow()
    expected = sql(
        data_dir,
        f"SELECT {', '.join(CALL_KEY)}, status = 'late' {labeled_sql} AND is_test",
    )
    assert_same_rows(actual.drop_columns("p_late"), expected)

    probabilities = actual["p_late"].to_numpy()
    is_late = actual["is_late"].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if data_dir == data_dirs["sample"]:
        base_rate = sql(
            data_dir,
            f"SELECT avg((status = 'late')::INT) {labeled_sql} AND NOT is_test",
        )[0][0].as_py()
        assert np.mean((probabilities - is_late) ** 2) <= 0.8 * np.mean(
            (base_rate - is_late) ** 2
        )


def test_lateness_prediction_has_no_target_leakage(spark, data_dirs):
    arrivals = scan_table(spark, data_dirs["sample"], ARRIVALS)
    before = collect_sorted_rows(late_arrival_classifier(arrivals), *CALL_KEY, "p_late")
    is_changed = F.lead("route").over(duty_window()).isNull() & (
        F.col("service_date") >= before[0][0]
    )
    overrides = {
        "actual_arrival_time": "03:00:00",
        "actual_departure_time": "03:00:00",
        "on_time_status": "Late",
    }
    changed_df = arrivals.withColumns(
        {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert set(before) <= set(
        collect_sorted_rows(late_arrival_classifier(changed_df), *CALL_KEY, "p_late")
    )


@pytest.mark.parametrize(
    ("tables", "share_of_baseline"),
    [("long sample", 0.8), ("sample", 1), ("awkward", 1)],
)
def test_forecast_beats_route_mean_baseline(
    spark, data_dirs, tables, share_of_baseline
):
    data_dir = data_dirs[tables]
    daily_sql = build_train_test_split_sql("FROM daily_route_riders WHERE mode = 'bus'")
    expected = sql(
        data_dir,
        f"""SELECT route, service_date, riders, avg(riders) FILTER (NOT is_test) OVER (PARTITION BY route) AS own_mean
        FROM ({daily_sql}) QUALIFY is_test AND own_mean IS NOT NULL""",
    )
    actual = models.ridership_forecast(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("forecast"), expected.drop_columns("own_mean"))
    assert all(0 <= forecast < math.inf for forecast in actual["forecast"].to_pylist())
    mae, baseline_mae = (
        np.abs(table[3].to_numpy() - table["riders"].to_numpy()).mean()
        for table in (actual, expected)
    )
    assert mae <= share_of_baseline * baseline_mae


def test_forecast_learns_weekly_seasonality_from_training_days_only(spark):
    def typical_riders(day):
        return 40 if day.weekday() >= 5 else 100

    days = [date(2024, 3, number) for number in range(1, 31)]
    rows = [
        (day, "Green", 1, typical_riders(day) if day.day <= 24 else 7) for day in days
    ]
    rows += [(days[3], "Green", 2, 5000), (days[-1], "New", 1, 50)]
    actual = collect_sorted_rows(
        ridership_forecast(create_dataframe(spark, BLOCK_RIDERS, rows))
    )
    assert actual == [
        ("Green", day, 7, pytest.approx(typical_riders(day))) for day in days[24:]
    ]


def test_forecast_favors_recent_days_without_discarding_old_history(spark):
    def mean_forecast(initial_riders):
        riders = [initial_riders] * 100 + [1000 + 37 * day % 200 for day in range(200)]
        rows = [
            (date(2023, 1, 1) + timedelta(days=day), "Green", 1, count)
            for day, count in enumerate(riders)
        ]
        return fmean(
            value
            for (value,) in collect_sorted_rows(
                ridership_forecast(create_dataframe(spark, BLOCK_RIDERS, rows)),
                "forecast",
            )
        )

    assert 1050 < mean_forecast(900) < mean_forecast(1300) < 1150


def test_boardings_are_imputed_for_every_vehicle_day(spark, data_dirs, data_dir):
    bus_days_sql = """
        SELECT *, counted IS NOT NULL AND day(service_date) % 4 = 0
        FROM (SELECT vehicle, route, service_date, count(actual_arrival_time) AS stops
            FROM stored_arrivals GROUP BY ALL)
        LEFT JOIN (SELECT vehicle, route, service_date, sum(ons)::BIGINT AS counted FROM door_counts GROUP BY ALL)
            USING (vehicle, route, service_date)
        WHERE vehicle IS NOT NULL AND stops > 0"""
    actual = models.impute_uncounted_boardings(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("estimate"), sql(data_dir, bus_days_sql))
    assert all(0 <= estimate < math.inf for estimate in actual["estimate"].to_pylist())
    if data_dir == data_dirs["sample"]:
        counted_rows = [row for row in actual.to_pylist() if row["counted"] is not None]
        train_mean = fmean(
            row["counted"] for row in counted_rows if not row["held_out"]
        )
        mae = fmean(
            abs(row["counted"] - row["estimate"])
            for row in counted_rows
            if row["held_out"]
        )
        assert mae <= 0.8 * fmean(
            abs(row["counted"] - train_mean) for row in counted_rows if row["held_out"]
        )


def test_held_out_counts_do_not_affect_estimates(spark, data_dirs):
    arrivals, counts = scan_tables(spark, data_dirs["sample"], ARRIVALS, STOP_COUNTS)
    inflated = F.when(F.dayofmonth("counted_at") % 4 == 0, 99).otherwise(
        F.col("boardings")
    )
    before, after = (
        impute_uncounted_boardings(arrivals, counts_df).drop("counted").toArrow()
        for counts_df in (counts, counts.withColumn("boardings", inflated))
    )
    assert_same_rows(before, after)


def assert_valid_clusters(clustered_df, counts):
    hourly = defaultdict(lambda: np.zeros(24))
    for count in counts:
        if (count["boardings"] or 0) > 0:
            hourly[count["stop"]][count["counted_at"].hour] += count["boardings"]
    actual = collect_sorted_rows(clustered_df)
    assert [row[:3] for row in actual] == sorted(
        (stop, hours.sum(), hours.argmax()) for stop, hours in hourly.items()
    )

    profiles = np.array([hourly[stop] / boardings for stop, boardings, *_ in actual])

    def centroid_distances(labels):
        """Return each stop's squared distance to its assigned centroid and to the nearest centroid."""
        distances = {
            label: ((profiles - profiles[labels == label].mean(0)) ** 2).sum(1)
            for label in set(labels)
        }
        return np.array(
            [distances[label][i] for i, label in enumerate(labels)]
        ), np.min(list(distances.values()), 0)

    clusters = np.array([row[3] for row in actual])
    distinct_profiles = set(map(tuple, profiles))
    assert len(set(zip(map(tuple, profiles), clusters))) == len(distinct_profiles)
    assert set(clusters) <= {0, 1, 2, 3} and len(set(clusters)) == min(
        len(distinct_profiles), 4
    )
    assigned_dist, nearest_dist = centroid_distances(clusters)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (
        assigned_dist.sum()
        <= centroid_distances(np.digitize(profiles.argmax(1), [10, 15, 19]))[0].sum()
        + 1e-12
    )


def test_stops_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_valid_clusters(
        models.stop_demand_clusters(spark, data_dir),
        read_records(data_dir, STOP_COUNTS),
    )


@pytest.mark.parametrize("stops", [1, 4, 40])
def test_all_clusters_are_used_even_if_every_stop_peaks_in_the_morning(spark, stops):
    rng = Random(stops)
    counts = [
        {
            "stop": f"{stop}{scale}",
            "counted_at": datetime(2024, 3, 1, hour),
            "boardings": boardings * scale,
        }
        for stop, hour in product(range(stops), (6, 7, 8))
        for boardings in [rng.randint(1, 9)]
        for scale in (1, 2)
    ]
    assert_valid_clusters(
        stop_demand_clusters(create_dataframe(spark, STOP_COUNTS, counts)), counts
    )


def fit_pairwise_reference(counts):
    boardings, alightings = Counter(), Counter()
    for count in counts:
        boardings[count["route"], count["stop"]] += max(count["boardings"] or 0, 0)
        alightings[count["route"], count["stop"]] += max(count["alightings"] or 0, 0)
    riders = {
        (a, b): 1.0
        for a, b in product(+boardings, +alightings)
        if a[0] == b[0] and a != b
    }
    for axis, marginals in [(1, alightings), (0, boardings)] * 20:
        sums = defaultdict(float)
        for pair, value in riders.items():
            sums[pair[axis]] += value
        riders = {
            pair: value * marginals[pair[axis]] / sums[pair[axis]]
            for pair, value in riders.items()
        }
    return {(*a, b[1]): value for (a, b), value in riders.items()}


def assert_fit_matches_reference(fitted_df, counts):
    actual = collect_sorted_rows(fitted_df)
    expected = sorted(fit_pairwise_reference(counts).items())
    assert [row[:3] for row in actual] == [pair for pair, _ in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [riders for _, riders in expected], rtol=1e-9
    )


def test_origin_destination_fit_matches_pairwise_reference(spark, data_dir):
    assert_fit_matches_reference(
        models.origin_destination_fit(spark, data_dir),
        read_records(data_dir, STOP_COUNTS),
    )


def test_origin_destination_fit_handles_skewed_and_multi_chunk_routes(spark):
    stops = [
        ("lone", 0, 5, 5),
        ("no exits", 0, 5, 0),
        ("no exits", 1, 5, None),
        ("one exit", 0, 5, 9),
    ]
    stops += [
        ("one exit", 1, 2, 0),
        ("hub", 0, 10**9, 10**9),
        ("hub", 1, 1, 1),
        ("hub", 2, 3, 1),
    ]
    stops += [
        ("long", stop, stop + 1, 3 * (stop % 100 == 0))
        for stop in range(ORIGINS_PER_CHUNK + 50)
    ]
    rows = [
        (route, str(stop), boardings, alightings)
        for route, stop, boardings, alightings in stops
    ]
    counts = create_dataframe(
        spark, "route string, stop string, boardings int, alightings int", rows
    )
    assert_fit_matches_reference(
        origin_destination_fit(counts), collect_records(counts)
    )
