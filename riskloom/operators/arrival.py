"""Account history in arrival order, as seen by a live scorer, and the resulting account state.

Late and future-dated payments are processed as they arrive, never dropped or reordered. The columns
match :mod:`riskloom.operators.history`. Totals and the previous payment use window functions; only
the recent-payment list is maintained in Python. Both split hot accounts into slices to handle skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.numbers import (
    add_exact,
    exact_to_double,
    to_exact_parts,
    saturating_subtract,
)
from riskloom.operators.history import prior_payment_aggregates, with_mean_and_travel
from riskloom.operators.recent_list import (
    ENTRIES_TYPE,
    INITIAL_STATE_SCHEMA,
    SCAN_OUTPUT_SCHEMA,
    RecentList,
)
from riskloom.operators.timeline import SLICE_COLUMN, Timeline, latest, running_count
from riskloom.operators.validation import scorable
from riskloom.schemas import LONG, REQUIRED_FIELDS, build_schema


def with_arrival_history(
    transactions: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    state: DataFrame | None = None,
    idle_ms: int | None = None,
) -> DataFrame:
    """Return the scorable payments with history columns, computed per account in ``seq`` order.

    ``state`` is the previously saved state, one ``ACCOUNT_STATE`` row per account. If an account's
    ``arrival_ms`` advances by ``idle_ms`` or more, its last location and recent-payment list expire
    but its totals are retained; ``after_expiry`` flags the first payment after the gap.

    Every column of ``transactions`` is serialized to Python, so select only the required ones first.
    """
    timeline = arrival_timeline(transactions)
    sliced = timeline.sliced(scorable(transactions))
    hot_rows = timeline.stored_busy(sliced, "arrival_ms", *REQUIRED_FIELDS)
    return with_sliced_arrival_history(
        timeline, sliced, config, state, idle_ms, hot_rows
    )


def arrival_timeline(transactions: DataFrame) -> Timeline:
    """Build a timeline of scorable payments, partitioned by account and ordered by ``seq``."""
    # Slice boundaries fall between scorable rows, so saved state shares a slice with the account's next payment.
    return Timeline(scorable(transactions), "account_id", ["seq"], transactions.count())


def with_sliced_arrival_history(
    timeline: Timeline,
    sliced: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    state: DataFrame | None = None,
    idle_ms: int | None = None,
    hot_rows: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`with_arrival_history`, but for already sliced scorable rows. Nothing is materialized.

    The state carried between slices is derived from the materialized ``hot_rows``. Omitting them
    requires extra passes over ``sliced``, which is suitable when it is cached.
    """
    hot_rows = (
        None if hot_rows is None else _union_with_state(timeline, hot_rows, state)
    )
    payments = _with_running_totals(
        timeline, _union_with_state(timeline, sliced, state), hot_rows, idle_ms
    )
    hot_payments = (
        timeline.busy(payments)
        if hot_rows is None
        else _with_running_totals(timeline, hot_rows, hot_rows, idle_ms)
    )
    scanned = _scan_slices(payments, hot_payments, timeline, build_recent_list(config))
    prev_cols = ("prev_country", "prev_lat", "prev_lon", "prev_timestamp")
    null_if_expired = {
        name: F.when(~F.col("after_expiry"), F.col(name)) for name in prev_cols
    }
    return with_mean_and_travel(scanned.withColumns(null_if_expired)).drop(
        "_opens", "_held", SLICE_COLUMN
    )


def get_final_account_state(history: DataFrame) -> DataFrame:
    """Return each account's ``ACCOUNT_STATE`` after its last payment in :func:`with_arrival_history`."""
    total = add_exact(F.col("prior_total"), to_exact_parts(F.col("amount")))
    return history.where("_closes").select(
        "account_id",
        (F.col("prior_count") + 1).alias("txn_count_lifetime"),
        exact_to_double(total).alias("total_amount_lifetime"),
        F.col("country").alias("last_country"),
        F.col("latitude").alias("last_lat"),
        F.col("longitude").alias("last_lon"),
        F.col("timestamp_ms").alias("last_timestamp"),
        F.col("_closing.timestamp_ms").alias("recent_ts"),
        F.col("_closing.amount").alias("recent_amounts"),
        F.col("arrival_ms").alias("last_arrival_ms"),
        total.alias("exact_total"),
    )


def build_recent_list(config: RuleConfig) -> RecentList:
    """Build a ``RecentList`` from the subset of the config that Python workers need."""
    return RecentList(
        config.recent_limit,
        config.velocity_window_ms,
        config.micro_window_ms,
        config.micro_amount,
    )


def _union_with_state(
    timeline: Timeline, sliced: DataFrame, state: DataFrame | None
) -> DataFrame:
    """Union the payments with the saved state, recording each row's contribution to the running totals."""
    df = sliced.withColumns(
        {"_payments": F.lit(1).cast(LONG), "_saved": F.lit(None).cast(ENTRIES_TYPE)}
    )
    df = df.withColumn("_spent", to_exact_parts(F.col("amount")))
    if state is None:
        return df
    return df.unionByName(
        timeline.sliced(_state_to_seed_rows(state)), allowMissingColumns=True
    )


def _with_running_totals(
    timeline: Timeline, df: DataFrame, hot_rows: DataFrame | None, idle_ms: int | None
) -> DataFrame:
    """Add the history columns computed by window functions, then filter out the state seed rows."""
    boundary_cols = {
        "_opening": F.lag("_saved").over(timeline.window),
        "_opens": F.row_number().over(timeline.window) == 1,
        "_closes": F.lead("seq").over(timeline.window).isNull(),
    }
    df = timeline.with_earlier(
        df.withColumns(boundary_cols),
        hot_rows,
        prior_count=running_count(F.col("_payments")),
        _prev_arrival=latest(F.col("arrival_ms")),
        **prior_payment_aggregates(F.col("_spent")),
    )
    return (
        df.withColumn("after_expiry", _has_expired(idle_ms))
        .where(F.col("seq").isNotNull())
        .drop("_payments", "_spent", "_saved", "_prev_arrival")
    )


def _state_to_seed_rows(state: DataFrame) -> DataFrame:
    """Convert each account's state to one seed row summarizing its history. Its null ``seq`` sorts first."""
    return state.select(
        "account_id",
        F.lit(None).cast(LONG).alias("seq"),
        F.col("txn_count_lifetime").alias("_payments"),
        F.col("exact_total").alias("_spent"),
        F.col("last_country").alias("country"),
        F.col("last_lat").alias("latitude"),
        F.col("last_lon").alias("longitude"),
        F.col("last_timestamp").alias("timestamp_ms"),
        F.col("last_arrival_ms").alias("arrival_ms"),
        F.arrays_zip("recent_ts", "recent_amounts").cast(ENTRIES_TYPE).alias("_saved"),
    )


def _has_expired(idle_ms: int | None) -> Column:
    if idle_ms is None:
        return F.lit(False)
    arrival_gap_ms = saturating_subtract(F.col("arrival_ms"), F.col("_prev_arrival"))
    return F.coalesce(arrival_gap_ms >= idle_ms, F.lit(False))


def _scan_slices(
    payments: DataFrame,
    hot_payments: DataFrame,
    timeline: Timeline,
    recent_list: RecentList,
) -> DataFrame:
    """Scan each slice from its initial recent-payment list, which is derived from ``hot_payments``."""
    if not timeline.is_cut:
        return _scan_partitions(payments, timeline, recent_list)
    initial_states = (
        _summarize_slices(hot_payments, timeline, recent_list)
        .groupBy("account_id")
        .applyInArrow(
            lambda summaries: recent_list.open_slices(summaries), INITIAL_STATE_SCHEMA
        )
    )
    initialized = (
        timeline.join_per_slice(payments, initial_states)
        .withColumns(
            {
                "_opening": F.coalesce(
                    "_opening", F.when(F.col("_opens"), F.col("_carried"))
                ),
                "_ends_account": F.coalesce("_is_last_slice", F.lit(True)),
            }
        )
        .drop("_carried", "_is_last_slice")
    )
    return (
        _scan_partitions(initialized, timeline, recent_list)
        .withColumn("_closes", F.col("_closes") & F.col("_ends_account"))
        .drop("_ends_account")
    )


def _summarize_slices(
    hot_payments: DataFrame, timeline: Timeline, recent_list: RecentList
) -> DataFrame:
    """Return one row per hot-account slice, summarizing how it updates any incoming recent-payment list."""
    required_cols = (
        "seq",
        "timestamp_ms",
        "amount",
        "after_expiry",
        "_opening",
        "_closes",
    )
    local_scan = _scan_partitions(
        hot_payments.select(*timeline.partition, *required_cols), timeline, recent_list
    )
    running_window = timeline.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        local_scan.withColumn("_seen", F.max("timestamp_ms").over(running_window))
        .groupBy(*timeline.partition, "_held")
        .agg(
            F.min("_seen").alias("reached"),
            F.max("_seen").alias("latest"),
            F.max("after_expiry").alias("clears"),
            F.max(F.when(F.col("_closes"), F.col("_closing"))).alias("_closing"),
        )
        .groupBy(*timeline.partition)
        .agg(
            F.sort_array(F.collect_list("reached")).alias("growth"),
            *(F.max(name).alias(name) for name in ("latest", "clears", "_closing")),
        )
    )


def _scan_partitions(
    payments: DataFrame, timeline: Timeline, recent_list: RecentList
) -> DataFrame:
    """Run the recent-payment scan over each partition.

    ``payments`` comes from the timeline's window, so each slice is already in a single partition.
    """
    output_schema = build_schema(
        payments.drop("_opening").schema, StructType.fromDDL(SCAN_OUTPUT_SCHEMA)
    )
    ordered = payments.sortWithinPartitions(*timeline.partition, *timeline.order)
    # Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
    initialized = ordered.withColumn("_opening", F.coalesce("_opening", F.array()))
    return initialized.mapInArrow(recent_list.sweep_batches, output_schema)
