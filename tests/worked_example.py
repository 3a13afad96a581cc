"""A small synthetic dataset and the hand-computed expected results for every job.

A and B share devices m1 and m2. C later takes over m2 and only uses a misspelled app name. "a" is a
misspelling of A. One record is duplicated and one has a null contract.
"""

import json
import math
from datetime import date, datetime, timedelta
from typing import NamedTuple

from tests.odd_tables import SCHEMAS
from tests.support import ENTERTAINMENT, KIDS, MOVIES, SPORT, TV

ERROR = "Error"
FEB = date(2022, 2, 1)
F28 = date(2022, 2, 28)
M1 = date(2022, 3, 1)
M2 = date(2022, 3, 2)
M7 = date(2022, 3, 7)
A1 = date(2022, 4, 1)
A5 = date(2022, 4, 5)
A6 = date(2022, 4, 6)
MAY1 = date(2022, 5, 1)
RUN1, RUN2 = date(2021, 12, 4), date(2021, 12, 11)
FIRST, FIFTH, SIXTH, RETRY, MAY = (
    f"2022{name}.json" for name in ("0401", "0405", "0406", "0412_retry", "0501")
)

# Fields: record ID, log date, delivery delay in days, contract, device, app, duration.
RECORDS = [
    ("r1", F28, 1, "A", "m1", "CHANNEL", 100),
    ("r1", F28, 2, "A", "m1", "CHANNEL", 100),
    ("r2", M1, 1, "A", "m2", "SPORT", 300),
    ("r3", M1, 1, "B", "m2", "VOD", 90_000),
    ("r4", M2, 1, "B", "m1", "CHILD", 50),
    ("r5", M7, 13, "C", "m2", "vod", 7),
    (None, M7, 1, None, "m1", "RELAX", None),
    ("r6", F28, 0, "a", None, "VOD", -5),
]
CATEGORIES = [TV, TV, SPORT, MOVIES, KIDS, ERROR, ENTERTAINMENT, MOVIES]

# Larger dataset for jobs with thresholds: ten contracts use both apps, and the first uses four devices.
CROWD_RECORDS = [
    *((None, M1, 1, f"K{n}", f"k{n}", "CHANNEL", 10 * n + 10) for n in range(10)),
    *((None, M1, 1, f"K{n}", f"k{n}", "VOD", 1) for n in range(10)),
    *((None, M1, 1, "K0", mac, "RADIO", 0) for mac in ("K:0", "p", "q", "r")),
]


def _source(*fields) -> dict:
    return dict(zip(SCHEMAS["viewing_log"]["_source"].names, fields))


def _make_json_line(record_id: str, *fields) -> str:
    return json.dumps({"_id": record_id, "_source": _source(*fields)})


def to_viewing_log_rows(records: list[tuple]) -> list[tuple]:
    return [
        (
            record_id,
            day,
            datetime.combine(day + timedelta(delay), datetime.min.time()),
            _source(*fields),
        )
        for record_id, day, delay, *fields in records
    ]


TABLES = {
    "viewing_log": to_viewing_log_rows(RECORDS),
    "log_lines": [
        (1, FIRST, _make_json_line("a", "A", "m1", "VOD", 10)),
        (2, FIRST, "broken"),
        (3, FIRST, " "),
        (4, FIFTH, _make_json_line("b", "A", None, "VOD", "NaN")),
        (5, FIFTH, _make_json_line("c", "B", "m2", "SPORT", "2.5")),
        (6, SIXTH, _make_json_line("d", "B", "m2", "RADIO", -4)),
        (7, RETRY, _make_json_line("a", "A", "m1", "VOD", 10)),
        (8, MAY, _make_json_line("e", "A", "m1", "CHILD", 3)),
    ],
    "stored_profiles": [
        *[("A", RUN1, 10, 0, 0, 0, None, 1)] * 2,
        ("Z", RUN2, *[None] * 6),
    ],
    "contract_outcomes": [("A", 1, False), ("B", 0, False), ("C", 0, True)],
    "category_rules": [
        (2, "VOD", "Films"),
        (1, "VOD", None),
        (3, "VOD", "Other"),
        (4, "CHANNEL", TV),
    ],
    "run_requests": [
        (1, "1", "20220401", "20220406", None, "2", "1"),
        (2, "2", None, None, f"{FIRST}, {FIRST},absent", "1", "3"),
        (3, "1", "20220406", "20220401", None, "1", "1"),
    ],
}


class PartialResult(NamedTuple):
    """Expected subset of columns or rows for a large or model-dependent result, or a result on CROWD_RECORDS."""

    rows: list
    columns: str = "*"
    where: str = "true"
    data: str = "worked_dir"


def profile(
    contract, devices, most_watched=TV, taste=ERROR, tv=0, movies=0, kids=0, sport=0
) -> tuple:
    return contract, tv, movies, 0, kids, sport, devices, most_watched, taste


def entropy(*shares: float) -> float:
    return -sum(share * math.log2(share) for share in shares)


def population_stability_index(current: float, baseline: float) -> float:
    """Return the PSI for two bins, given the current and baseline shares of the first bin."""
    return (current - baseline) * math.log(current / baseline) + (
        baseline - current
    ) * math.log((1 - current) / (1 - baseline))


PROFILE_A = profile("A", 3, SPORT, SPORT, tv=200, sport=300)
PROFILE_B = profile("B", 2, MOVIES, KIDS, movies=90_000, kids=50)
OTHER_PROFILES = [PROFILE_B, profile("C", 1), profile("a", 0, movies=-5)]
PROFILES = [PROFILE_A, *OTHER_PROFILES]
PROFILES_WITH_NULL_CONTRACT = [*PROFILES, profile(None, 1)]
LIFETIME_PROFILES = [
    profile("A", 5, SPORT, SPORT, tv=220, sport=300),
    *OTHER_PROFILES,
    profile("Z", 0),
]
EXPLORATION_PROFILES = [
    ("A", 200, 0, 0, 0, 300, 0, 3, SPORT, SPORT),
    ("B", 0, 90_000, 0, 50, 0, 0, 2, MOVIES, KIDS),
    ("C", 0, 0, 0, 0, 0, 7, 1, TV, ERROR),
    ("a", 0, -5, 0, 0, 0, 0, 1, TV, ERROR),
]
CATEGORY_TOTALS = [
    ("A", TV, 2, 200),
    ("A", SPORT, 1, 300),
    ("B", MOVIES, 1, 90_000),
    ("B", KIDS, 1, 50),
    ("C", ERROR, 1, 7),
    (None, ENTERTAINMENT, 1, None),
    ("a", MOVIES, 1, -5),
]
DEVICE_COUNTS = [
    ("A", 3, 3, 2),
    ("B", 2, 2, 2),
    ("C", 1, 1, 1),
    (None, 1, 1, 1),
    ("a", 1, 0, 0),
]
APP_MONTHS = [
    (FEB, TV, "CHANNEL", 2, 200, 1, 1),
    (FEB, MOVIES, "VOD", 1, -5, 1, 0),
    (M1, SPORT, "SPORT", 1, 300, 1, 1),
    (M1, MOVIES, "VOD", 1, 90_000, 1, 1),
    (M1, KIDS, "CHILD", 1, 50, 1, 1),
    (M1, ERROR, "vod", 1, 7, 1, 1),
    (M1, ENTERTAINMENT, "RELAX", 1, 0, 0, 1),
]
SEGMENTS = [
    (SPORT, SPORT, 1, 0.25, 500, 500),
    (MOVIES, KIDS, 1, 0.25, 90_050, 90_050),
    (TV, ERROR, 2, 0.5, -5, -2.5),
]
INACTIVE_DAYS = [M2 + timedelta(offset) for offset in range(1, 5)]

LOG_PROFILE_B = profile("B", 2, SPORT, SPORT, sport=2.5)
APRIL_PROFILES_BY_FILE = [profile("A", 1, MOVIES, MOVIES, movies=10), LOG_PROFILE_B]
LOG_PROFILES_AT_ONCE = [profile("A", 2, KIDS, KIDS, kids=3), LOG_PROFILE_B]
LOG_PROFILES_BY_FILE = [profile("A", 2, MOVIES, KIDS, movies=10, kids=3), LOG_PROFILE_B]
DAILY_LINES = [
    (FIRST, "A", 10),
    (FIFTH, "A", None),
    (FIFTH, "B", 2.5),
    (SIXTH, "B", -4),
    (MAY, "A", 3),
]
SCAN_COLUMNS = "file_name, contract, duration"
