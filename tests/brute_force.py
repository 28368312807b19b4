"""Row-by-row Python reference implementation of account history, used to verify the Spark versions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from riskloom.config import DEFAULT_RULES, RuleConfig

HISTORY_COLUMNS = (
    "seq",
    "prior_count",
    "prior_avg",
    "prev_country",
    "recent_count",
    "micro_count",
)


def is_scorable(row: dict) -> bool:
    numeric_values = [row[name] for name in ("amount", "latitude", "longitude")]
    required_values = [
        *numeric_values,
        row["account_id"],
        row["country"],
        row["timestamp_ms"],
    ]
    return None not in required_values and all(map(math.isfinite, numeric_values))


def sort_scorable_by_event_time(rows: Iterable[dict]) -> list[dict]:
    return sorted(
        filter(is_scorable, rows), key=lambda row: (row["timestamp_ms"], row["seq"])
    )


def history(
    rows: Iterable[dict], config: RuleConfig = DEFAULT_RULES, idle_ms: float = math.inf
) -> list[tuple]:
    """Compute ``HISTORY_COLUMNS`` for each scorable row, in input order."""
    rows_by_account = defaultdict(list)
    recent_by_account = defaultdict(list)
    result = []
    for row in filter(is_scorable, rows):
        account_id, prior_rows = row["account_id"], rows_by_account[row["account_id"]]
        is_active = (
            bool(prior_rows)
            and row["arrival_ms"] - prior_rows[-1]["arrival_ms"] < idle_ms
        )
        recent_rows = recent_by_account[account_id] if is_active else []
        micro_payments = [e for e in recent_rows if e["amount"] < config.micro_amount]
        result.append(
            (
                row["seq"],
                len(prior_rows),
                (
                    sum(e["amount"] for e in prior_rows) / len(prior_rows)
                    if prior_rows
                    else row["amount"]
                ),
                prior_rows[-1]["country"] if is_active else None,
                len(filter_within_window(recent_rows, row, config.velocity_window_ms)),
                len(filter_within_window(micro_payments, row, config.micro_window_ms)),
            )
        )
        prior_rows.append(row)
        recent_by_account[account_id] = [
            *filter_within_window(recent_rows, row, config.retention_ms),
            row,
        ][-config.recent_limit :]
    return result


def filter_within_window(entries: list[dict], row: dict, window_ms: int) -> list[dict]:
    return [e for e in entries if row["timestamp_ms"] - e["timestamp_ms"] <= window_ms]
