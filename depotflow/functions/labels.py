"""Extract bus, block, route, shift, status and name labels from free text. Unmatched input yields null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions import ColumnOrName, as_column

# Route names and the bus formats used by dispatchers: a fleet number, or the full form CC1211(11).
ROUTE_NAMES = ("ORANGE", "PURPLE", "BANNER", "GREEN")
FLEET_PREFIX = "CC"
FLEET_NUMBER_PATTERN = r"(\d{3,4})"
BUS_WITH_SHORT_NUMBER_PATTERN = r"CC\d{4}\((\d{2})\)"

# Ferry log file names contain the route and month, e.g. "HC2 03.2024.xlsx".
FERRY_FILE_NAME_PATTERN = r"HC(\d+) \d{1,2}\.\d{4}\.xlsx"

# Tracker statuses as returned by ``normalize_arrival_status``. The first three apply to observed arrivals.
ON_TIME = "on time"
EARLY = "early"
LATE = "late"
MISSING = "missing"
RATED_STATUSES = (ON_TIME, EARLY, LATE)


def _extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def block_number(text: ColumnOrName) -> Column:
    """Concatenate all digits into a number: ``Orange 1`` is 1, ``O_2`` is 2 and ``1 / 2`` is 12."""
    return F.regexp_replace(text, r"\D", "").try_cast("bigint")


def block_code(text: ColumnOrName, routes: Sequence[str] = ROUTE_NAMES) -> Column:
    """Extract the route initial and one digit: ``Green 12`` is ``G1``, while ``Green12`` is ``G2``."""
    initials = "".join(re.escape(route[0].upper()) for route in routes)
    pattern = rf"^([{initials}])[\w\p{{L}}]* ?(\d)"
    upper_text = F.upper(text)
    return F.concat(F.substring(upper_text, 1, 1), _extract(upper_text, pattern, 2))


def route_name(text: ColumnOrName, routes: Sequence[str] = ROUTE_NAMES) -> Column:
    """Extract the first route name in the text, in upper case."""
    return _extract(
        F.upper(text), f"({'|'.join(re.escape(route.upper()) for route in routes)})"
    )


def shift_of_day(text: ColumnOrName) -> Column:
    """Return ``PM`` if the block text contains it (case-sensitive); otherwise ``AM``, including for null."""
    return F.when(as_column(text).contains("PM"), "PM").otherwise("AM")


def bus_id(text: ColumnOrName) -> Column:
    """Extract the tracker's bus ID: ``Van 905`` becomes ``CC905``."""
    return F.concat(F.lit(FLEET_PREFIX), _extract(text, FLEET_NUMBER_PATTERN))


def vehicle_label(text: ColumnOrName) -> Column:
    """Extract the rider-facing bus label: ``CC1211(11)`` becomes ``Bus 11``."""
    return F.concat(
        F.lit("Bus "), _extract(F.upper(text), BUS_WITH_SHORT_NUMBER_PATTERN)
    )


def route_id_from_path(path: ColumnOrName) -> Column:
    """Extract the route ID from a ferry log's file name. Return null for any other file."""
    return F.regexp_extract(path, rf"(?:^|/){FERRY_FILE_NAME_PATTERN}\z", 1).try_cast(
        "bigint"
    )


def operator_key(name: ColumnOrName) -> Column:
    """Normalize the case and spacing of an operator's name. Return null if the result is empty."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(name, " +", " "))), F.lit(""))


def normalize_arrival_status(status: ColumnOrName) -> Column:
    """Trim and lowercase an arrival status."""
    return F.lower(F.trim(status))
