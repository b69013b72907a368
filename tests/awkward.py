"""Generate input tables dense with edge cases. All names, places and corrupt files are synthetic.

Values are drawn from small pools, so ties, duplicate keys and exact boundary values are frequent. The
dates cover a leap day, a month boundary, a daylight-saving gap and both ends of the loaded range.
"""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from depotflow import schemas
from tests.workbooks import build_cell_rows, build_grid_sheet, build_workbook

COMMON_DAYS = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 9), date(2024, 3, 10)]
RARE_DAYS = [
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2024, 11, 3),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
NEW_DAYS = [date(2024, 3, 2), date(2024, 3, 11), date(2024, 4, 1)]

# The last two routes sort differently by code point than by UTF-16 code unit.
ROUTES = ["Orange", "Orange", "Orange", "orange", "Orange ", "", "Ｏ", "\U0001f68c"]
STOPS = ["Hub", "Hub", "Hub", "HUB", "Hub ", "Café", "Mill", "Quay", ""]
SPECIAL_STRINGS = [
    'Detour, use "Mill"\nnot Quay',
    "a\r\nb",
    "c\rd",
    " \\N ",
    '""',
    "#1",
    "x" * 71,
    "\t",
    "\\",
]
BUSES = ["CC1001", "CC1001", "CC1002", "CC1002 ", "cc1002", "\U0001f68c" * 10]
BLOCKS = ["O_1", "O_1", "O_2", "O__2", "relief", "9" * 20]
STATUSES = [
    "On Time",
    "Late",
    "Late",
    "Late",
    "Early",
    "Missing",
    " LATE ",
    "on time",
    "Late\t",
    "Cancelled",
    "",
]
NAMES = [
    "Ann Lee",
    " ann  lee ",
    "Anne Lee",
    "Anne Le",
    "Anna Le",
    "Zoé Ray",
    "ZOE RAY",
]
NAMES += ["Bo", "B", "Q", " ", "Nan Lee"]
COUNTS = [0, 0, 1, 2, 3, 5, 8, 13, 100, 101, -4, 2**31 - 1]
COORDINATES = [
    (39.0, -76.0),
    (39.0002, -76.0),
    (39.0004, -76.0),
    (39.002, -76.0),
    (0.0, 179.99995),
    (0.0, -179.99995),
]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (90.000001, 5.0),
    (-90.0, 180.0),
    (None, 5.0),
    (5.0, -180.5),
]
RAW_COORDINATES = [
    (math.nan, 1.0),
    (39000000.0, -76.0),
    (39.0000005, -76.0000005),
    (999.9999996, 1.0),
    (math.inf, 1.0),
]

GRID_BLOCKS = [
    "Block 1",
    "Block 2",
    "1 / 2",
    "Total",
    "Total",
    "total 3",
    "Spare",
    4,
    "9" * 20,
    None,
]
GRID_COUNTS = [
    0,
    7,
    12,
    19,
    20.9,
    -3.7,
    0.00005,
    3000000000,
    "closed",
    "12",
    True,
    time(8),
    None,
    None,
]
DISPATCH_BUSES = [
    "CC1001(01)",
    "cc1002(02)",
    "CC1001 (01)",
    "Van 905",
    "#12345",
    "Spare 12",
    1001,
    None,
]
DISPATCH_BLOCKS = [
    "Orange 1",
    "orange2 PM",
    "Green 12 pm",
    "Green12",
    "Bé 3",
    "Relief Banner 1",
    "O  1",
    1,
    None,
]
DISPATCH_SHEET_NAMES = [
    "3.1.24",
    "03.01.24 ",
    " 3.2.24",
    "3.9.2024",
    "2.30.24",
    "12.31.69",
    "1.1.68",
    "3.1.24 (2)",
    "Notes",
]
FERRY_DATES = [
    "3/1/2024",
    " 3-1-24 ",
    "3.9.69",
    "MARCH 9, 2024",
    "mar 10, 2024",
    "2024-02-29 23:59:59",
    *COMMON_DAYS,
]
FERRY_INVALID_DATES = [
    "2/30/2024",
    "3/1-2024",
    "Sept 2, 2024",
    "2024-3-1",
    "Total",
    " ",
    45352,
    time(8),
    True,
]
FERRY_COUNTS = [
    0,
    40,
    12.7,
    -2.5,
    " +29 ",
    "-3",
    "12.7",
    "1e3",
    "3000000000",
    3e9,
    True,
    time(8),
    None,
]
FERRY_FILE_NAMES = [
    "HC2 03.2024.xlsx",
    "HC02 3.2024.xlsx",
    "HC2 04.2024.xlsx",
    "HC10 03.2024.xlsx",
    "HC 03.2024.xlsx",
]


class RandomDataGenerator(Random):
    """Generate random values and rows for the input tables."""

    def pick(self, common_values, rare_values=(None,), rate=0.08):
        return self.choice(rare_values if self.random() < rate else common_values)

    def day(self, days=COMMON_DAYS):
        return self.pick(days, RARE_DAYS)

    def second(self):
        """Return a second of the day: just after midnight, in the DST gap, around noon or just before midnight."""
        return (
            self.choice([0, 7200, 41400, 82800])
            + 300 * self.randrange(12)
            + self.choice([0, 0, 0, 1, 59, 60, 299])
        )

    def instant(self, days=COMMON_DAYS):
        micros = self.pick([0], [1, 500_000, 999_999])
        return datetime.combine(self.day(days), time()) + timedelta(
            seconds=self.second(), microseconds=micros
        )

    def call(self, days=COMMON_DAYS):
        scheduled = self.second()
        actual = scheduled + self.pick(
            [0, 0, 60, -60, 150, 300, 301, -900], [43200, -43199, 7200]
        )
        times = (
            scheduled,
            self.pick([actual], rate=0.3),
            self.pick([scheduled]),
            self.pick([actual + self.choice([0, 9, 600, 601])]),
        )
        time_strings = [
            (
                None
                if sec is None
                else f"{sec // 3600 % 24:02}:{sec // 60 % 60:02}:{sec % 60:02}"
            )
            for sec in times
        ]
        stop_fields = (
            self.day(days),
            self.choice(ROUTES),
            self.pick(STOPS, [None, *SPECIAL_STRINGS]),
            self.choice(BLOCKS),
        )
        return *stop_fields, *time_strings, self.pick(STATUSES), self.pick(BUSES)

    def run(self, days=COMMON_DAYS):
        start = self.instant(days)
        duration = timedelta(
            seconds=self.choice(
                [0, -60, 300, 300, 900, 3600, 43200, 86400, 86401, 200_000]
            )
        )
        return (
            self.choice(BUSES),
            self.pick(ROUTES),
            start,
            self.pick([start + duration]),
        )

    def count(self, rare_coordinates, days=COMMON_DAYS):
        stop = self.choice(STOPS)
        coordinates = self.pick(
            [COORDINATES[STOPS.index(stop) % len(COORDINATES)]],
            rare_coordinates,
            rate=0.3,
        )
        return (
            self.choice(BUSES),
            self.choice(ROUTES),
            stop,
            *coordinates,
            self.instant(days),
            *map(self.pick, [COUNTS] * 2),
        )

    def stored_count(self):
        row = self.count(COORDINATES + INVALID_COORDINATES)
        return tuple(
            Decimal(f"{value:.6f}") if isinstance(value, float) else value
            for value in row
        )

    def hand_count(self, *key_values):
        day = date(2024, 1, 20) + timedelta(self.randrange(60))
        return day, *key_values, self.pick([100, 101, 104], [None, *COUNTS], 0.3)

    def assignment(self):
        day = self.day() + timedelta(self.choice([0, 0, 0, 1, 2]))
        shift_fields = (
            self.choice(["O1", "O2", "relief"]),
            self.choice(NAMES),
            day,
            self.pick(["AM", "PM"], ["pm"]),
        )
        return (
            self.choice(BUSES),
            self.pick(["Bus 01"]),
            self.pick(["ORANGE"]),
            *shift_fields,
        )

    def spoil(self, value):
        """Occasionally replace a value with a null or malformed one to simulate export errors."""
        if not isinstance(value, str):
            return self.pick([value], rate=0.03)
        return self.pick(
            [value],
            [
                None,
                "",
                "NaT",
                "NaN",
                value.removeprefix("0"),
                value + "\n",
                "é" * 21,
                "24:00:00",
            ],
        )

    def feed(self, events):
        """Generate report lines, including repeated events with different values and exact duplicate lines."""
        sampled_events = enumerate(self.choices(events, k=2 * len(events)))
        lines = [
            (self.day(COMMON_DAYS + NEW_DAYS), seq, *map(self.spoil, event))
            for seq, event in sampled_events
        ]
        return self.choices(lines, k=len(lines))

    def grid(self):
        padding = [None] * self.randrange(2)
        days = [
            self.pick(
                COMMON_DAYS, ["3/1/2024", time(8), None], self.choice([0.1, 0.1, 1])
            )
            for _ in range(3)
        ]
        data_rows = [
            [
                *(self.pick([None], ["note"]) for _ in padding),
                self.pick([None], ["Orange", "Green", "Far too long", 7], rate=0.6),
                self.choice(GRID_BLOCKS),
                *self.choices(GRID_COUNTS, k=3),
                self.pick([None], GRID_COUNTS, rate=0.25),
            ]
            for _ in range(self.pick([14], [0, 3]))
        ]
        return build_grid_sheet(
            [*padding, self.pick(["Route"], COMMON_DAYS), "Block", *days, NEW_DAYS[0]],
            *data_rows,
        )

    def dispatch(self):
        columns = (
            DISPATCH_BUSES,
            DISPATCH_BLOCKS,
            [*NAMES[:2], " ", "x" * 51, 7, None],
            ["note", None],
        )
        return [
            [self.choice(values[: self.choice([2, 9])]) for values in columns]
            for _ in range(16)
        ]

    def ferry_log(self):
        header = self.sample(
            ["Date", "Date", "Boardings", "Boardings", "Count", "date", None], 5
        )

        def generate_cell(name):
            if name == "Date":
                return self.pick(FERRY_DATES, [*FERRY_INVALID_DATES, None], rate=0.3)
            return self.pick(FERRY_COUNTS, [2**31 - 1], rate=0.03)

        return [
            header,
            *(
                self.pick([[generate_cell(name) for name in header]], [[]], rate=0.02)
                for _ in range(25)
            ),
        ]

    def workbooks(self):
        """Generate workbooks as a mapping of file path to ``{sheet name: rows}``."""
        sheets_by_path = {}
        for name in (
            "March.xlsx",
            "März 50%+.xlsx",
            "_b: [1].xlsx",
            "~$March.xlsx",
            "old/March.xlsx",
            "March.XLSX",
        ):
            sheet_names = self.sample(
                ["Week 1", "Week 2", " Summary", "SUMMARY 2", "Sheet1", "Corrections"],
                5,
            )
            sheets_by_path[f"grids/{name}"] = {
                sheet: self.pick([self.grid()], [[]], rate=0.04)
                for sheet in sheet_names
            }
            sheets_by_path[f"dispatch/{name}"] = {
                sheet: self.dispatch() for sheet in self.sample(DISPATCH_SHEET_NAMES, 5)
            }
        for name in (
            *FERRY_FILE_NAMES,
            "old/HC3 03.2024.xlsx",
            "HC3 03-2024.xlsx",
            "Copy of HC3 03.2024.xlsx",
        ):
            sheets_by_path[f"ferry/{name}"] = {
                sheet: self.pick([self.ferry_log()], [[]])
                for sheet in ("Log", "More", "Sheet3")
            }
        return sheets_by_path

    def deliveries(self):
        files = [
            (path, build_workbook(sheets))
            for _ in range(2)
            for path, sheets in self.workbooks().items()
        ]
        files += [
            (path, self.choice([b"", content[:300]]))
            for path, content in self.sample(files, 8)
        ]
        files += self.choices(files, k=20)
        self.shuffle(files)
        return [
            (3 * index - 20, path, self.instant(), content)
            for index, (path, content) in enumerate(files)
        ]


def _deduplicate_by_key(schema, rows):
    key_indices = [list(schema.columns).index(key) for key in schema.keys]
    return list(
        {tuple(row[index] for index in key_indices): row for row in rows}.values()
    )


def generate_tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    generator = RandomDataGenerator(seed)
    arrivals = [generator.call() for _ in range(2500)]
    runtimes = [generator.run() for _ in range(150)]
    counts = [
        generator.count(INVALID_COORDINATES + RAW_COORDINATES, COMMON_DAYS + NEW_DAYS)
        for _ in range(600)
    ]
    overlapping_counts = [
        (*row[:3], Decimal(39), None, row[5], 1, 1)
        for row in counts[:200]
        if row[5].date() in COMMON_DAYS
    ]
    ferry_counts = [
        generator.hand_count(generator.choice([2, 10, 2**40])) for _ in range(150)
    ]
    stored_tables = [
        (
            schemas.ARRIVALS,
            [arrival for arrival in arrivals if arrival[0] not in RARE_DAYS[1:4]],
        ),
        (schemas.RUNTIMES, runtimes),
        (
            schemas.STOP_COUNTS,
            [generator.stored_count() for _ in range(2500)] + overlapping_counts,
        ),
        (
            schemas.BLOCK_RIDERS,
            [
                generator.hand_count(generator.choice(ROUTES), generator.randrange(3))
                for _ in range(500)
            ],
        ),
        (schemas.OPERATORS, [generator.assignment() for _ in range(300)]),
        (
            schemas.FERRY_RIDERS,
            [(route, day, riders) for day, route, riders in ferry_counts],
        ),
    ]
    return {
        **{
            schema.name: _deduplicate_by_key(schema, rows)
            for schema, rows in stored_tables
        },
        schemas.ARRIVAL_LINES.name: generator.feed(
            arrivals[:400] + [generator.call(NEW_DAYS) for _ in range(400)]
        ),
        schemas.RUNTIME_LINES.name: generator.feed(
            runtimes[:60] + [generator.run(COMMON_DAYS + NEW_DAYS) for _ in range(60)]
        ),
        schemas.RIDERSHIP_LINES.name: generator.feed(counts),
        schemas.DELIVERIES.name: generator.deliveries(),
        schemas.CELLS.name: [
            cell
            for workbook in generator.workbooks().items()
            for cell in build_cell_rows(*workbook)
        ],
    }
