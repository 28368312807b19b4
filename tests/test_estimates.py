"""Validate approximate aggregations and sampling against exact results."""

import bisect
import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.config import DAY_MS
from riskloom.operators import sketches
from riskloom.operators.cases import sample_for_review
from riskloom.plans import investigation, monitoring, reports
from riskloom.plans.inputs_sql import (
    ACCEPTED,
    ARRIVAL_DAY,
    SCORABLE,
    WITH_SCORED,
    header,
)
from tests.compare import run_sql
from tests.made_up import payment


def query_grouped_values(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in run_sql(data_dir, sql):
        groups[tuple(key)].append(value)
    return groups


def make_payments_df(spark, num_rows, **columns):
    defaults = {name: F.lit(value) for name, value in payment().items()}
    return spark.range(num_rows).withColumns(defaults | columns)


def assert_percentiles(estimates, values):
    values, tolerance = sorted(values), 0.001 * len(values) + 1
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_amount_quantiles(spark, data_dir):
    amounts = query_grouped_values(
        data_dir, f"WITH {SCORABLE} SELECT merchant_category, amount FROM scorable"
    )
    rows = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:1]: row.n for row in rows} == {
        key: len(group) for key, group in amounts.items()
    }
    for row in rows:
        assert_percentiles(row[2:], amounts[row[:1]])


def test_arrival_delays(spark, data_dir):
    sql = f"WITH {ACCEPTED} SELECT {header('source')}, arrival_ms - timestamp_ms FROM accepted"
    delays = query_grouped_values(data_dir, sql)
    rows = monitoring.approx_arrival_delay(spark, data_dir).collect()
    exact_counts = {
        key: (len(group), sum(ms > 10_000 for ms in group))
        for key, group in delays.items()
    }
    assert {row[:1]: row[1:3] for row in rows} == exact_counts
    for row in rows:
        assert_percentiles(row[3:], delays[row[:1]])


def test_active_accounts(spark, data_dir):
    ids_by_day = query_grouped_values(
        data_dir, f"WITH {SCORABLE} SELECT {ARRIVAL_DAY}, account_id FROM scorable"
    )
    rows = reports.approx_active_accounts(spark, data_dir).collect()
    assert {row[:1]: row.txns for row in rows} == {
        day: len(ids) for day, ids in ids_by_day.items()
    }
    for row in rows:
        for estimate, lookback_days in zip(row[2:], (0, 6, 10_000), strict=True):
            start_day = row.arrival_day - datetime.timedelta(lookback_days)
            active_ids = {
                a
                for (day,), ids in ids_by_day.items()
                if start_day <= day <= row.arrival_day
                for a in ids
            }
            assert estimate == pytest.approx(len(active_ids), rel=0.05, abs=2)


def test_active_accounts_at_high_cardinality(spark):
    row_id = F.col("id")
    payments = make_payments_df(
        spark,
        600_000,
        account_id=row_id.cast("string"),
        arrival_ms=row_id % 3 * 4 * DAY_MS,
    )
    latest_row = (
        sketches.estimate_active_accounts(payments)
        .orderBy(F.desc("arrival_day"))
        .first()
    )
    assert latest_row[2:] == pytest.approx((200_000, 400_000, 600_000), rel=0.05)


def test_heavy_hitters(spark, data_dir):
    estimates = {
        row[:2]: row.est_txns
        for row in reports.heavy_hitters(spark, data_dir).collect()
    }
    rows = run_sql(
        data_dir,
        f"WITH {SCORABLE} SELECT {', '.join(sketches.TRAFFIC_FIELDS)} FROM scorable",
    )
    exact_counts = Counter(
        pair for row in rows for pair in zip(sketches.TRAFFIC_FIELDS, row) if pair[1]
    )
    assert {
        pair for pair, n in exact_counts.items() if n >= 0.01 * len(rows)
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.009 * len(rows)
        assert abs(estimate - exact_counts[pair]) <= 0.001 * len(rows)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    account_id = (
        F.when(bucket < 10, "1%")
        .when(bucket < 18, "0.8%")
        .otherwise(F.col("id").cast("string"))
    )
    payments = make_payments_df(spark, 500_000, account_id=account_id)
    [heavy_hitter] = sketches.find_heavy_hitters(payments, ["account_id"]).collect()
    assert (heavy_hitter.field_value, heavy_hitter.est_txns) == (
        "1%",
        pytest.approx(5000, abs=500),
    )


def test_review_sample_covers_every_stratum(spark, data_dir):
    strata = query_grouped_values(
        data_dir, f"{WITH_SCORED} SELECT {ARRIVAL_DAY}, fraud_detected, seq FROM scored"
    )
    samples = defaultdict(list)
    for row in investigation.review_sample(spark, data_dir).collect():
        samples[row[:2]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        size = len(strata[stratum])
        assert sorted(row.draw_no for row in rows) == list(range(1, min(size, 20) + 1))
        assert len({row.seq for row in rows} & set(strata[stratum])) == len(rows)
        assert {(row.stratum_size, row.weight) for row in rows} == {
            (size, size / len(rows))
        }


def test_review_sample_is_uniform_and_deterministic(spark):
    row_id = F.col("id")
    columns = {
        "seq": row_id,
        "arrival_ms": F.floor(row_id / 100) * DAY_MS,
        "fraud_detected": F.lit(False),
    }
    scored = spark.range(20_000).withColumns(columns)
    sample = sorted(sample_for_review(scored).collect())
    assert sorted(sample_for_review(scored.repartition(3)).collect()) == sample
    assert sorted(sample_for_review(scored, seed=1).collect()) != sample
    quartile_counts = Counter(row.seq % 100 // 25 for row in sample)
    assert quartile_counts == pytest.approx(dict.fromkeys(range(4), 1000), rel=0.12)
