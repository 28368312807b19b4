import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.config import RuleConfig
from riskloom.functions.draws import DeterministicRandom
from riskloom.functions.geo import haversine_km, speed_kmh
from riskloom.functions.numbers import (
    LONG_MAX,
    LONG_MIN,
    floor_div,
    is_finite,
    round_half_up,
    saturating_subtract,
)
from riskloom.functions.times import iso_time, iso_time_micros, utc_date, utc_week_start
from tests.made_up import INFINITY, NAN


@pytest.fixture
def apply(spark):
    def evaluate(func, data_type, *inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        column_names = [f"c{n}" for n in range(len(rows[0]))]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} {data_type}" for name in column_names)
        )
        return [row[0] for row in df.select(func(*map(F.col, column_names))).collect()]

    return evaluate


def test_round_half_up_rounds_ties_and_near_ties_up(apply):
    values = (2.675, 0.125, 1.005, 1.00499, -0.125, 1e300, None)
    rounded = apply(lambda x: round_half_up(x, 2), "double", *values)
    assert rounded == [2.68, 0.13, 1.01, 1.0, -0.12, 1e300, None]


def test_is_finite(apply):
    results = apply(is_finite, "double", 1e308, NAN, INFINITY, -INFINITY, None)
    assert results == [True, False, False, False, None]


def test_integer_arithmetic_at_long_bounds(apply):
    values = (LONG_MIN, -1, 0, 999, LONG_MAX)
    assert apply(lambda x: floor_div(x, 1000), "long", *values) == [
        x // 1000 for x in values
    ]
    pairs = ((5, 3), (LONG_MAX, -1), (LONG_MIN, 1), (None, 1))
    assert apply(saturating_subtract, "long", *pairs) == [2, LONG_MAX, LONG_MIN, None]


def test_haversine_distance(apply):
    cases = {
        (40.7128, -74.0060, 6.5244, 3.3792): 8472.7,
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): 111.2,
        (31.7, 12.3, -31.7, -167.7): math.pi * 6371,
        (100.0, 0.0, 80.0, 180.0): 0.0,
    }
    assert apply(haversine_km, "double", *cases) == pytest.approx(
        [*cases.values()], abs=0.1
    )
    assert apply(haversine_km, "double", (None, 1.0, 2.0, 3.0)) == [None]


def test_speed_requires_positive_elapsed_time(apply):
    assert apply(speed_kmh, "long", (450, 1_800_000), (1, 0), (1, -5)) == [
        900.0,
        None,
        None,
    ]


def test_iso_time(apply):
    cases = {
        1_740_816_309_120: "2025-03-01T08:05:09.120000+00:00",
        1_741_487_400_000: "2025-03-09T02:30:00+00:00",
        0: "1970-01-01T00:00:00+00:00",
        253_402_300_799_999: "9999-12-31T23:59:59.999000+00:00",
        253_402_300_800_000: None,
        -1: None,
    }
    assert apply(iso_time, "long", *cases) == [*cases.values()]


def test_iso_time_parsing_is_strict(apply):
    cases = {
        "1970-01-01T00:00:01Z": 1_000_000,
        "1970-01-01T05:30:00.25+05:30": 250_000,
        "1969-12-31T23:00:00.000001-01:00": 1,
        "2025-02-30T00:00:00Z": None,
        "2025-03-01T24:00:00Z": None,
        "2025-03-01 00:00:00Z": None,
        "2025-03-01t00:00:00z": None,
        "2025-03-01T00:00:00": None,
        "2025-03-01T00:00:00Z\n": None,
        "2025-03-01T00:00:00.1234567Z": None,
    }
    assert apply(iso_time_micros, "string", *cases) == [*cases.values()]


def test_days_and_weeks_are_utc(apply):
    sunday_night = 1_740_959_999_999
    monday = 1_740_960_000_000
    days = apply(utc_date, "long", -1, monday, LONG_MAX)
    assert days == [datetime.date(1969, 12, 31), datetime.date(2025, 3, 3), None]
    weeks = apply(utc_week_start, "long", sunday_night, monday)
    assert weeks == [datetime.date(2025, 2, 24), datetime.date(2025, 3, 3)]


def test_random_draws_are_unbiased_and_independent(spark):
    rng = DeterministicRandom(1, "id")
    columns = rng.choice("kind", {"a": 1, "b": 3}), rng.amount("amount", 0.01, 0.03)
    counts = Counter(map(tuple, spark.range(24_000).select(*columns).collect()))
    expected = {
        (kind, cents / 100): n
        for kind, n in (("a", 2000), ("b", 6000))
        for cents in (1, 2, 3)
    }
    assert counts == pytest.approx(expected, rel=0.08)
    assert spark.range(1).select(rng.index("nothing", 0)).first()[0] is None


def test_rule_config_parses_json_and_validates_settings():
    config = RuleConfig.from_json('{"risky_countries": ["XX"], "high_amount": 10}')
    assert config == RuleConfig(risky_countries=("XX",), high_amount=10.0)
    with pytest.raises(TypeError):
        RuleConfig.from_json('{"hihg_amount": 10}')
    for invalid_settings in ({"recent_limit": 0}, {"risky_countries": "NG"}):
        with pytest.raises(ValueError):
            RuleConfig(**invalid_settings)
