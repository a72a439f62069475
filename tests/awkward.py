"""Small edge-case input tables that satisfy only the documented input guarantees.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from crowdgauge.functions.labels import WEEKDAYS
from crowdgauge.sources.tables import INPUT_TABLES
from tests.rows import write_tables

INT_MAX = 2**31 - 1
HOT_PLACE = 1
UNREGISTERED_PLACE = 77
HUGE_ID = 2**62

PLACES = [
    (HOT_PLACE, 1, "Gym", 10),
    (2, 1, "Pool", 11),
    (3, 1, 'The "Box" (a), b', 11),
    (-4, 2, "Gym", 10),
    (HUGE_ID, 2, "Dōjō ", -12),
    (6, 2, "Hall", 13),
    (7, 3, "Spin Room", 10),
]
OPENING_HOURS = [
    *[(1, dow, 0, 1439) for dow in (0, 2, 3, 4, 6)],
    (1, 1, 877, 952),
    *[(2, dow, 840, 990) for dow in (0, 1, 2, 3)],
    (2, 5, 900, 600),
    (2, 6, -20, 2000),
    (9, 0, 0, 1439),
]
MONTH_PICKS = [(2020, 2), (2021, 3), (2021, 3), (1999, 12)]

# Covers consecutive weeks around the queries' "now", the same period a year earlier, an ISO week
# 53, both daylight saving transitions, and the Unix epoch boundary.
_DAYS = [
    *[datetime(2021, 1, 27) + timedelta(days=n) for n in range(46)],
    *[datetime(2020, 2, 26) + timedelta(days=n) for n in range(9)],
    *[datetime(2020, 12, 30) + timedelta(days=n) for n in range(7)],
    datetime(2019, 12, 30),
    datetime(2019, 6, 19),
    datetime(2020, 3, 29),
    datetime(2020, 10, 25),
]
_EPOCH_DAYS = [datetime(1969, 12, 31), datetime(1970, 1, 1)]
_MINUTES = [0, 150, 345, 360, *range(840, 1000, 15), 1065, 1080, 1425]


def _random_timestamp(rng: random.Random, days: list[datetime]) -> datetime:
    offset = rng.choice([0, 0, 0, 1, 899_999_999, rng.randrange(900_000_000)])
    return rng.choice(days) + timedelta(
        minutes=rng.choice(_MINUTES), microseconds=offset
    )


def _generate_readings(
    rng: random.Random, count: int, days: list[datetime]
) -> list[tuple]:
    def maybe_corrupt(value: int) -> int | None:
        return (
            rng.choice([None, 0, -3, INT_MAX, -INT_MAX - 1])
            if rng.random() < 0.06
            else value
        )

    rows = []
    for seq in rng.sample(range(-(2**61), 2**61), count):
        place_id = rng.choice(
            [HOT_PLACE] * 3 + [2, 3, -4, HUGE_ID, 7, UNREGISTERED_PLACE]
        )
        ts = _random_timestamp(
            rng, days + _EPOCH_DAYS if place_id == UNREGISTERED_PLACE else days
        )
        occupancy = (
            0 if ts.day % 9 == 0 else 8 if place_id == 3 else rng.randrange(5, 14)
        )
        entries = ts.hour * 10 + ts.minute // 15
        counters = (occupancy, 8 + ts.month % 2 * 4, entries, entries - occupancy)
        rows.append((seq, place_id, ts, *map(maybe_corrupt, counters)))
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    def random_entry() -> str:
        name = rng.choice(["Gym", "Gym", "gym", "Pool", "Dōjō ", "a: (1, 2), b", "{x}"])
        counts = [
            rng.choice(["None", "-4", "0", "007", "12", "15", "999999999"])
            for _ in range(4)
        ]
        return f"'{name}': ({', '.join(counts[: rng.choice([2, 4])])})"

    def random_line() -> str:
        time = rng.choice(["0:00", "2:30", "02:30", "14:59", "15:00", "15:15", "23:45"])
        entries = ", ".join(random_entry() for _ in range(rng.randint(1, 4)))
        text = f'{rng.choice(WEEKDAYS)},{time},"{{{entries}}}"'
        malformed = [
            "",
            "monday",
            text[:-3],
            text * 2,
            text.title(),
            f"{text}\r\r",
            f"{text}\n{text}",
        ]
        malformed += [
            text.replace(time, "24:00"),
            text.replace(")", ", 1)"),
            f" {text}",
        ]
        return (rng.choice(malformed) if rng.random() < 0.2 else text) + rng.choice(
            ["", "\r"]
        )

    weeks = [(2020, 1), (2020, 13), (2020, 53), (2021, 9)]
    file_names = [f"counts_{year}_week_{week:02d}.csv" for year, week in weeks]
    file_names += [
        "Recount_2021_w_09.csv",
        "recount_2021_w_09.csv",
        "counts_2021_week_53.csv",
    ]
    file_names += [
        "counts_2021_week_00.csv",
        "counts_2021_week_09.csv.gz",
        "../a: b.txt",
        "_notes",
    ]
    return [
        (centre_id, file_name, line_no, random_line())
        for centre_id in (1, 2, -8)
        for file_name in file_names
        for line_no in range(1, rng.randint(20, 60))
    ]


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, **dict.fromkeys(INPUT_TABLES, ()))
