"""The live scorer's account state as a table, for inspection, upgrades and warm starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DAY_MS, DEFAULT_RULES, RuleConfig
from riskloom.operators.arrival import get_final_account_state, with_arrival_history
from riskloom.operators.scoring import ARRIVAL_INPUTS
from riskloom.schemas import ACCOUNT_STATE
from riskloom.sources.keyed import KeyedTable


def open_account_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create a table with one ``ACCOUNT_STATE`` row per account."""
    return KeyedTable.create_if_missing(spark, path, ACCOUNT_STATE, ["account_id"])


def export_account_state(
    transactions_df: DataFrame, path: str, config: RuleConfig = DEFAULT_RULES
) -> KeyedTable:
    """Upsert the state that the live scorer would hold after processing all of ``transactions_df``."""
    table = open_account_state_table(transactions_df.sparkSession, path)
    table.upsert(
        get_final_account_state(
            with_arrival_history(transactions_df.select(*ARRIVAL_INPUTS), config)
        )
    )
    return table


def expire_idle_accounts(state_table: KeyedTable, idle_ms: int = DAY_MS) -> None:
    """Clear the last location and recent payments of idle accounts in saved state, preserving totals.

    An account is idle if its ``last_arrival_ms`` is at least ``idle_ms`` before the table's maximum.
    The table is rewritten without the cleared values. A running stream can expire state using its own clock.
    """

    def apply_expiry(state_df: DataFrame) -> DataFrame:
        return clear_idle(
            state_df, (state_df.agg(F.max("last_arrival_ms")).first()[0] or 0) - idle_ms
        )

    state_table.fold(apply_expiry)


def clear_idle(state_df: DataFrame, cutoff_ms: int) -> DataFrame:
    """Clear the state of accounts with no arrivals after ``cutoff_ms``, preserving their totals."""
    reset_values = {
        name: F.lit(None)
        for name in ("last_country", "last_lat", "last_lon", "last_timestamp")
    }
    reset_values |= {name: F.array() for name in ("recent_ts", "recent_amounts")}
    is_idle = F.col("last_arrival_ms") <= cutoff_ms
    return state_df.withColumns(
        {
            name: F.when(is_idle, reset_values[name]).otherwise(F.col(name))
            for name in reset_values
        }
    )
