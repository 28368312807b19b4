"""Synthetic payments, messages and complete sets of input tables for tests. All data is fictitious,
including the deliberately corrupted payloads.
"""

from __future__ import annotations

import datetime
import json
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.config import DAY_MS, MINUTE_MS
from riskloom.schemas import LOCATION, PAYMENT, TRANSACTION
from riskloom.sources.tables import SCHEMAS

START_MS = 1_704_067_200_000
NAN, INFINITY = float("nan"), float("inf")

NEW_YORK = ("US", "New York", 40.7128, -74.0060)
LOS_ANGELES = ("US", "Los Angeles", 34.0522, -118.2437)
LONDON = ("UK", "London", 51.5074, -0.1278)
PARIS = ("FR", "Paris", 48.8566, 2.3522)
RUSE = ("BG", "Ruse", 43.8356, 25.9657)
GIURGIU = ("RO", "Giurgiu", 43.9037, 25.9699)
LAGOS = ("NG", "Lagos", 6.5244, 3.3792)
LOCATIONS = (NEW_YORK, LOS_ANGELES, LONDON, PARIS, RUSE, GIURGIU, LAGOS)
EDGE_CASE_LOCATIONS = (
    ("", "", 0.0, 0.0),
    ("ng", None, 120.5, 3.0),
    ("FJ", "Date line", -16.8, 179.99),
)

SPECIAL_CHARS_TEXT = ' "Café" \\ \U0001f600\t\r\n  '


def payment(
    offset_seconds: float = 0, amount: float = 100.0, place: tuple = NEW_YORK, **fields
) -> dict:
    """Build a complete, valid payment timestamped ``offset_seconds`` after ``START_MS``."""
    return {
        "transaction_id": "t",
        "account_id": "a",
        "card_id": "c",
        "amount": amount,
        "currency": "USD",
        "transaction_type": "purchase",
        "merchant_id": "m0",
        "merchant_name": "Shop",
        "merchant_category": "grocery",
        **dict(zip(LOCATION.names, place)),
        "timestamp_ms": START_MS + round(offset_seconds * 1000),
        "event_time": "2024-01-01T00:00:00+00:00",
        "is_fraud": False,
        "fraud_pattern": "none",
        "device_id": "d",
        "ip_address": "192.0.2.1",
        "session_id": "s",
        **fields,
    }


def delivered(payments: Iterable[dict]) -> list[dict]:
    """Convert payments to transactions, defaulting ``seq`` and ``arrival_ms`` to follow input order."""
    return [
        {"seq": n, "arrival_ms": START_MS + n, **row}
        for n, row in enumerate(payments, 1)
    ]


def make_message(seq: int, payload: dict | str | None, **fields) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(
            {k: v for k, v in payload.items() if k not in ("seq", "arrival_ms")}
        )
    metadata = {"partition_id": 0, "msg_offset": seq, "arrival_ms": START_MS + seq}
    return {"seq": seq, **metadata, "payload": payload, **fields}


def report(
    feedback_id: int,
    transaction_id: str | None,
    is_fraud: bool | None,
    reported_ms: float,
) -> dict:
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
    return {
        "feedback_id": feedback_id,
        "transaction_id": transaction_id,
        "confirmed_fraud": is_fraud,
        "channel": (None, "manual_review", "chargeback")[feedback_id % 3],
        "reported_at": epoch + datetime.timedelta(milliseconds=reported_ms),
    }


def nested(flat_row: dict) -> dict:
    return {**flat_row, "location": {name: flat_row[name] for name in LOCATION.names}}


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TRANSACTION
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_transactions(
    min_rows: int, seed: int, start_ms: int = START_MS
) -> list[dict]:
    """Generate transactions with bursts, tied/late/future timestamps, duplicates, nulls and key skew."""
    rng = random.Random(seed)
    accounts = ["busy"] * 8 + ["", "A", "a", " a", "～", "\U0001f600", *"bcdefghijk"]
    amounts = [
        0.0,
        -20.0,
        1.99,
        2.0,
        2.675,
        100.0,
        100.0,
        57.31,
        2000.0,
        4499.99,
        4500.0,
        9000.5,
    ]
    rows, clock_ms = [], start_ms
    while len(rows) < min_rows:
        account = rng.choice(accounts)
        home = rng.choice(LOCATIONS)
        clock_ms += rng.choice(
            [0, 1000, 5 * MINUTE_MS, 30 * MINUTE_MS, DAY_MS // 4, DAY_MS]
        )
        interval_ms = rng.choice([0, 500, 1000, 10_000, 60_000])
        is_card_testing = rng.random() < 0.3
        future_skews_ms = rng.choice([[100_000], [200_000, 400_000, DAY_MS]])
        for _ in range(
            rng.choice([1, 1, 1, 2, 3, 8, 16, 70 if account == "busy" else 4])
        ):
            clock_ms += interval_ms
            skew_ms = rng.choice(
                [0] * 25 + [-300_000, -300_001, -2 * DAY_MS, *future_skews_ms]
            )
            row = payment(
                amount=(
                    0.5
                    if is_card_testing and rng.random() < 0.8
                    else rng.choice(amounts)
                ),
                place=(
                    home
                    if rng.random() < 0.8
                    else rng.choice(LOCATIONS + EDGE_CASE_LOCATIONS)
                ),
                transaction_id=rng.choice(
                    [f"t{seed}-{len(rows)}"] * 4 + ["copy", "copy", "", "t9"]
                ),
                account_id=account,
                card_id=rng.choice(
                    [f"card-{account}"] * 60 + ["", f"x{rng.randrange(60)}"]
                ),
                device_id=rng.choice(
                    [f"dev-{account}"] * 30 + ["", f"x{rng.randrange(25)}"]
                ),
                merchant_id=f"m{rng.randrange(16)}",
                merchant_name=rng.choice(["Shop", SPECIAL_CHARS_TEXT]),
                merchant_category=rng.choice(["grocery", "atm", "ATM", ""]),
                timestamp_ms=rng.choice(
                    [clock_ms + skew_ms] * 80 + [0, clock_ms // 1000, -5000]
                ),
                is_fraud=rng.random() < (0.8 if is_card_testing else 0.1),
                fraud_pattern=rng.choice(["none", "card_testing", "drill", ""]),
            )
            if rng.random() < 0.15:
                row[rng.choice(PAYMENT.names)] = None
            if rng.random() < 0.02:
                row[rng.choice(["amount", "latitude"])] = rng.choice(
                    [NAN, INFINITY, -INFINITY]
                )
            arrival_ms = clock_ms - rng.choice([0] * 9 + [5000])
            rows.append({"seq": 7 * len(rows) - 100, "arrival_ms": arrival_ms, **row})
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write small versions of all input tables that violate assumptions real data does not guarantee."""
    rng = random.Random(seed)
    transactions = make_edge_case_transactions(1200, seed)
    new_rows = make_edge_case_transactions(
        500, seed + 1, transactions[-1]["arrival_ms"] - 1000
    )
    messages = [_make_edge_case_message(row, rng) for row in new_rows]
    dead_letters = [
        _make_edge_case_message(row, rng)
        for row in make_edge_case_transactions(40, seed + 2) + new_rows[:20]
    ]
    delays = [-1, -0.5, 0, 0.5, DAY_MS, DAY_MS, 30 * DAY_MS + 0.5, 30 * DAY_MS + 1]
    labels = [True, False, False, False, None]
    feedback = [
        report(
            n,
            row["transaction_id"],
            rng.choice(labels),
            row["arrival_ms"] + rng.choice(delays),
        )
        for n, row in enumerate(rng.sample(transactions, 50) * 2)
    ]
    commits = [
        {
            "group_id": rng.choice(["risk-scorer", "audit", "Audit"]),
            "partition_id": rng.randrange(4),
            "committed_offset": rng.choice([None, 5, row["msg_offset"], 10**6]),
            "committed_ms": row["arrival_ms"] - rng.choice([0, 0, 1, 400 * DAY_MS]),
        }
        for row in rng.sample(messages, 80)
    ]
    registry = [
        {
            "account_id": "busy",
            "home_country": "US",
            "home_lat": 40.7,
            "home_lon": -74.0,
        },
        {
            "account_id": "a",
            "avg_txn_amount": 0.0,
            "home_lat": NAN,
            "home_lon": 1.0,
            "device_id": "",
        },
        {
            "account_id": "b",
            "avg_txn_amount": NAN,
            "is_high_risk": True,
            "device_id": "dev-b",
        },
        {
            "account_id": "",
            "avg_txn_amount": 20.0,
            "is_high_risk": False,
            "card_id": "old",
        },
        {"account_id": "never pays", "home_city": "Nowhere"},
    ]
    categories = (
        "online_retail",
        "grocery",
        "grocery",
        "grocery",
        "grocery",
        "grocery",
        "grocery",
    )
    return write_tables(
        folder,
        transactions=rng.sample(transactions, len(transactions)),
        raw_messages=rng.sample(messages, len(messages)),
        outbox=[nested(row) for row in new_rows[:60]] * 2 + [payment(), {}],
        dead_letters=[
            {**row, "letter_id": n}
            for n, row in enumerate(dead_letters + dead_letters[:9])
        ],
        consumer_offsets=commits * 2
        + [{"group_id": "idle", "partition_id": 0, "committed_ms": 1}],
        model_feedback=feedback + feedback[:20],
        accounts=registry,
        merchants=[
            {
                "merchant_id": f"m{n}",
                "merchant_name": SPECIAL_CHARS_TEXT,
                "merchant_category": category,
            }
            for n, category in enumerate(categories * 2)
        ],
        cities=[
            {"city_id": n, **dict(zip(LOCATION.names, location))}
            for n, location in enumerate(LOCATIONS)
        ],
        outbox_queue=_make_edge_case_queue(new_rows, rng),
        **_make_crashed_score_table(new_rows, rng),
    )


def _make_edge_case_queue(transactions: list[dict], rng: random.Random) -> list[dict]:
    """Build a shuffled outbox queue.

    The long merchant names are, in order, over the byte limit, over it once escaped, and just under it.
    """
    queue = [
        {**nested(row), "failed_attempts": rng.choice([0] * 9 + [None, 3, 4])}
        for row in transactions
    ]
    for row, name in zip(queue[5:], ["é" * 500_000, "\x01" * 170_000, "x" * 999_000]):
        row.update(merchant_name=name, failed_attempts=4 if "é" in name else 0)
    queue[0]["location"] = None
    return rng.sample(queue, len(queue))


def _make_crashed_score_table(
    transactions: list[dict], rng: random.Random
) -> dict[str, list[dict]]:
    """Build a crashed job's stored scores and commit log, skewed towards one file and one message.

    Log entries may be duplicated, tied or incomplete, or refer to a null file or one with no rows.
    """
    rows = [
        {
            **row,
            "row_id": row_id,
            "file_id": rng.choice([0, rng.randrange(30), rng.randrange(30)]),
            "fraud_detected": rng.choice([True, True, False, None]),
            "detection_ts": rng.choice(
                [START_MS + rng.randrange(20 * DAY_MS)] * 9 + [None]
            ),
        }
        for row_id, row in enumerate(
            rng.choices(transactions[:200] + transactions[:1] * 100, k=500)
        )
    ]
    commit_times = [None, None, -7, -4, -3, 0]
    file_ids = [None, *range(34)]
    commit_log = [
        {
            "commit_id": rng.randrange(20),
            "committed_ms": rng.choice(commit_times),
            "file_id": file_id,
        }
        for file_id in [0, 0, 0, *rng.choices(file_ids, k=50)]
    ]
    return {"stored_scores": rows, "score_commits": commit_log + commit_log[:9]}


def _make_edge_case_message(row: dict, rng: random.Random) -> dict:
    body = {name: row[name] for name in PAYMENT.names}
    type_mismatches = [
        {"amount": "3.5"},
        {"card_id": 7},
        {"is_fraud": "true"},
        {"timestamp_ms": 1.5},
    ]
    body |= rng.choice(
        [{}] * 20
        + type_mismatches
        + [{"amount": 3}, {"extra": {"amount": 1}, "Amount": None}]
    )
    text = json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    version = {"key": "schema_version", "value": rng.choice(["1.0", "1.1", None])}
    source = {"key": "source", "value": rng.choice(["app", "web", None])}
    return make_message(
        row["seq"],
        rng.choice(
            [text] * 60
            + [None, "", " ", "null", "[]", text[:-9], text + "x", f"[{text}]"]
        ),
        partition_id=rng.choice([0, 0, 0, 1, 2]),
        msg_offset=row["seq"] // 14 + 100,
        arrival_ms=row["arrival_ms"],
        msg_key=rng.choice([row["account_id"]] * 8 + [None, row["card_id"]]),
        headers=rng.choice(
            [None, [], [version, source], [version, {**version, "value": "2"}]]
        ),
    )
