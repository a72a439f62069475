"""Tests for pages filtered to one place in one centre: their output and how much data they scan."""

import random

import pytest

from crowdgauge.jobs import history
from crowdgauge.jobs.pages import PageRequest, build_page_tables, serve_page
from crowdgauge.sources import store
from tests.rows import at, with_seq, spans, values, write_tables

CENTRE, GYM, POOL = 17, 170, 171
PLACES = [
    (c * 10 + n, c, name, n)
    for c in range(40)
    for n, name in enumerate(["Gym", "Pool"])
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)

    def generate_readings(weeks):
        timestamps = [
            at(f"{hour}:00", weeks=week) for week in weeks for hour in range(10, 16)
        ]
        rows = [
            (place[0], ts, rng.randrange(40)) for place in PLACES for ts in timestamps
        ]
        return with_seq(row for row in rows if rng.random() < 0.8)

    folder = tmp_path_factory.mktemp("centres")
    return write_tables(
        folder,
        readings=generate_readings([0, 1, 2]),
        fresh_readings=generate_readings([2]),
        places=PLACES,
    )


def test_page_request_rejects_bare_string_as_names():
    with pytest.raises(ValueError, match="collection of names"):
        PageRequest("annual", "Gym")
