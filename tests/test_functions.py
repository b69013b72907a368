"""Example-based tests for the column functions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from depotflow.functions import clock, counts, dates, geo, labels
from depotflow.layouts.feeds import missing_to_null
from tests.frames import create_dataframe, collect_sorted_rows

MARCH_2 = date(2024, 3, 2)

PARSING_CASES = {
    labels.block_number: {
        "Orange 1": 1,
        "O_2": 2,
        "1 / 2": 12,
        "007": 7,
        "Spare": None,
        "9" * 20: None,
        "٣": None,
    },
    labels.vehicle_label: {
        "CC1211(11)": "Bus 11",
        "cc1202(02)": "Bus 02",
        "CC1203 (03)": None,
        "Van 905": None,
    },
    labels.bus_id: {
        "CC1211(11)": "CC1211",
        "Van 905": "CC905",
        "#12345": "CC1234",
        "Spare 12": None,
    },
    labels.route_name: {
        "orange2 PM": "ORANGE",
        "Relief Banner 1": "BANNER",
        "Green/Purple": "GREEN",
        "B3": None,
    },
    labels.block_code: {
        "Purple 1": "P1",
        "orange2 PM": "O2",
        "Green 12 pm": "G1",
        "Green12": "G2",
        "Bé 3": "B3",
        "Orange  1": None,
        "Relief Banner 1": None,
    },
    labels.shift_of_day: {
        "orange2 PM": "PM",
        "Green 12 pm": "AM",
        "Purple 1": "AM",
        None: "AM",
    },
    labels.route_id_from_path: {
        "HC2 03.2024.xlsx": 2,
        "ferry/HC012 3.2024.xlsx": 12,
        "HC 03.2024.xlsx": None,
        "~$HC2 03.2024.xlsx": None,
        "HC2 03.2024.xlsx\n": None,
    },
    labels.operator_key: {"  zoé   Ray ": "ZOÉ RAY", " ": None},
    dates.sheet_date: {
        "3.2.24": MARCH_2,
        "03.02.24 ": MARCH_2,
        "1.1.68": date(2068, 1, 1),
        "12.31.69": date(1969, 12, 31),
        "2.30.24": None,
        "3.2.2024": None,
        "3.2.24 (2)": None,
    },
    dates.parse_date: {
        **dict.fromkeys(
            ["2024-03-02", "2024-03-02 23:59:59", " 3/2/2024 ", "03-02-24", "3.2.24"],
            MARCH_2,
        ),
        **dict.fromkeys(["March 2, 2024", "MAR 02, 2024"], MARCH_2),
        "1/1/99": date(2099, 1, 1),
        **dict.fromkeys(
            [
                "44622",
                "2024",
                "13/1/2024",
                "2/30/24",
                "3/2-24",
                "Smarch 2, 2024",
                "1/1/0000",
                "Total",
                "",
            ]
        ),
    },
    clock.clock_time: {
        "8:05:00": "08:05:00",
        "23:59:59": "23:59:59",
        **dict.fromkeys(
            ["24:10:00", "8:5:00", "08:05", " 8:05:00", "8:05:00\n", "NaT", ""]
        ),
    },
    clock.clock_seconds: {"00:00:00": 0, "08:05:09": 29109, "23:59:59": 86399},
    counts.truncate_count: {
        "20.9": 20,
        "-3.7": -3,
        "1E3": 1000,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    },
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_expected_values(spark, function):
    expected = {None: None} | PARSING_CASES[function]
    df = create_dataframe(spark, "text string", [(text,) for text in expected])
    assert dict(collect_sorted_rows(df, "text", function("text"))) == expected


def test_label_parsers_accept_custom_route_names(spark):
    df = create_dataframe(spark, "text string", [("Red 2",), ("Orange 1",)])
    actual = collect_sorted_rows(
        df,
        labels.route_name("text", ["Red", "Blue"]),
        labels.block_code("text", ["Red", "Blue"]),
    )
    assert actual == [(None, None), ("RED", "R2")]


def test_lenient_count_coerces_any_cell_to_integer(spark):
    cells = [
        (None, None, 0),
        ("bool", "TRUE", 0),
        ("number", "-2.5", -2),
        ("number", "12.7", 12),
        ("number", "3000000000", 0),
        ("text", " +29 ", 29),
        ("text", "12.7", 0),
        ("text", "closed", 0),
    ]
    df = create_dataframe(spark, "kind string, val string, wanted int", cells)
    assert (
        collect_sorted_rows(df, "kind", "val", counts.lenient_count("kind", "val"))
        == cells
    )


def test_as_date_column_accepts_only_dates_and_timestamps(spark):
    df = create_dataframe(
        spark,
        "day date, at timestamp_ntz, text string",
        [(MARCH_2, datetime(2024, 3, 2, 23, 59), "2024")],
    )
    assert collect_sorted_rows(
        df, dates.as_date_column(df, "day"), dates.as_date_column(df, "at")
    ) == [(MARCH_2, MARCH_2)]
    with pytest.raises(TypeError, match="not a date or timestamp"):
        dates.as_date_column(df, "text")


def test_time_differences_wrap_around_midnight(spark):
    expected = [
        (-86100, 300),
        (-43200, -43200),
        (43199, 43199),
        (43200, -43200),
        (86100, -300),
    ]
    df = create_dataframe(spark, "difference int, wrapped int", expected)
    assert (
        collect_sorted_rows(df, "difference", clock.wrap_seconds(F.col("difference")))
        == expected
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    before_gap = create_dataframe(
        spark, "at timestamp_ntz", [(datetime(2024, 3, 10, 1, 45),)]
    )
    in_gap = clock.add_seconds("at", 1800)
    assert collect_sorted_rows(
        before_gap,
        in_gap,
        clock.truncate_to_hour(in_gap),
        clock.seconds_between("at", in_gap),
    ) == [(datetime(2024, 3, 10, 2, 15), datetime(2024, 3, 10, 2), 1800)]


def test_haversine_distance_handles_antimeridian(spark):
    df = create_dataframe(
        spark,
        "a double, b double, c double, d double",
        [(0, 0, 0, 1), (0, 179.5, 0, -179.5)],
    )
    one_degree_m = pytest.approx(math.radians(geo.EARTH_RADIUS_M))
    assert collect_sorted_rows(df, geo.haversine_distance_m(*"abcd")) == [
        (one_degree_m,),
        (one_degree_m,),
    ]


def test_invalid_gps_fixes_are_filtered_out(spark):
    positions = [(0, 5), (90, -180), (0, 0), (90.1, 5), (5, None), (math.nan, 5)]
    valid_df = create_dataframe(
        spark, "latitude double, longitude double", positions
    ).filter(geo.is_valid_gps_fix())
    assert collect_sorted_rows(valid_df) == [(0, 5), (90, -180)]


def test_missing_value_sentinels_become_null(spark):
    df = create_dataframe(
        spark,
        "text string, number double",
        [("NaT", math.nan), ("NaN", None), ("", 0.0), ("nan", 1.0)],
    )
    assert collect_sorted_rows(missing_to_null(df, df.columns)) == [
        (None, None),
        (None, None),
        ("", 0.0),
        ("nan", 1.0),
    ]
