"""Link analysis for accounts that share a device, card or IP address.

The graph is bipartite: accounts connect to identifiers, never to each other. A public terminal with
a million users therefore adds a million edges rather than a quadratic number. All payments with an
account ID are included, scorable or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import is_identifier
from riskloom.operators.feedback import confirmed_frauds
from riskloom.operators.graph import (
    to_undirected_graph,
    connected_components,
    find_nearest_sources,
)
from riskloom.operators.skew import SaltedJoin, look_up
from riskloom.workspace import discard, materialize

IDENTIFIER_FIELDS = ("device_id", "card_id", "ip_address")

# Unrelated users can share an IP address, so only these fields link accounts.
LINKING_FIELDS = ("device_id", "card_id")

# Node IDs are "<field>:<value>". Accounts sort first, so each ring's minimum node is an account.
_ACCOUNT_PREFIX = "account_id:"

_STEPS_PER_WRITE = 2


def shared_identifiers(
    transactions: DataFrame, fields: Sequence[str] = IDENTIFIER_FIELDS
) -> DataFrame:
    """Return identifiers used by at least two accounts, with usage and fraud statistics."""
    return (
        _unpivot_identifiers(transactions, fields, "is_fraud", "arrival_ms")
        .groupBy("field_name", "field_value", "account_id")
        .agg(
            F.count("*").alias("txns"),
            F.bool_or("is_fraud").alias("has_fraud"),
            F.min("arrival_ms").alias("first_seen_ms"),
            F.max("arrival_ms").alias("last_seen_ms"),
        )
        .groupBy("field_name", "field_value")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("txns").alias("txns"),
            F.count_if("has_fraud").alias("fraud_accounts"),
            F.min("first_seen_ms").alias("first_seen_ms"),
            F.max("last_seen_ms").alias("last_seen_ms"),
        )
        .where(F.col("account_count") > 1)
    )


def build_link_graph(transactions: DataFrame) -> DataFrame:
    """Build a bipartite graph of accounts and the devices and cards they share with other accounts."""
    identifier = F.concat_ws(":", "field_name", "field_value").alias("identifier")
    edges = _unpivot_identifiers(transactions, LINKING_FIELDS).select(
        identifier, _account_node()
    )
    edges = materialize(edges.distinct())
    shared_ids = edges.groupBy("identifier").count().where(F.col("count") > 1)
    return to_undirected_graph(
        look_up(edges, shared_ids, "identifier", "left_semi", spread_by="node")
    )


def account_rings(transactions: DataFrame) -> DataFrame:
    """Return each linked account with the ID, size and fraud count of its ring (connected component)."""
    fraud_flags = (
        transactions.where("is_fraud")
        .select("account_id", F.lit(True).alias("has_fraud"))
        .distinct()
    )
    members = materialize(
        connected_components(build_link_graph(transactions))
        .where(F.col("node").startswith(_ACCOUNT_PREFIX))
        .select(
            _account_id_from_node("node").alias("account_id"),
            _account_id_from_node("component").alias("ring_id"),
        )
        .join(fraud_flags, "account_id", "left")
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count("has_fraud").alias("fraud_accounts")
    )
    return look_up(members, rings, "ring_id", "inner", spread_by="account_id").select(
        "account_id", "ring_id", "ring_size", "fraud_accounts"
    )


def hops_to_confirmed_fraud(transactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return each connected account's hop count to the nearest account with confirmed fraud."""
    sources = _defrauded_accounts(transactions, feedback).select(_account_node())
    return (
        find_nearest_sources(build_link_graph(transactions), sources)
        .where(F.col("node").startswith(_ACCOUNT_PREFIX))
        .select(
            _account_id_from_node("node").alias("account_id"),
            (F.col("distance") / 2).cast("int").alias("hops"),
            _account_id_from_node("source").alias("nearest_source"),
        )
    )


def propagate_device_risk(
    transactions: DataFrame, feedback: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from accounts with confirmed fraud through shared devices.

    In each step, a device's risk is the mean risk of its accounts. An account's risk then becomes
    ``damping`` times the mean risk of its devices plus ``(1 - damping) * base_risk``. A single-user
    device has the same risk as its user, so such devices are counted rather than joined. Accounts
    with no shared device skip the iteration and keep their base risk.
    """
    account_devices = materialize(
        _unpivot_identifiers(transactions, ["device_id"]).drop("field_name").distinct()
    )
    user_counts = account_devices.groupBy("field_value").agg(
        F.count("*").alias("users")
    )
    account_devices = look_up(
        account_devices, user_counts, "field_value", "inner", spread_by="account_id"
    )
    seed_accounts = _defrauded_accounts(transactions, feedback).withColumn(
        "base_risk", F.lit(1.0)
    )
    device_counts = account_devices.groupBy("account_id").agg(
        F.count("*").alias("devices"),
        F.count_if(F.col("users") == 1).alias("own_devices"),
    )
    accounts = materialize(
        _drop_null_accounts(transactions)
        .select("account_id")
        .distinct()
        .join(seed_accounts, "account_id", "left")
        .join(device_counts, "account_id", "left")
        .fillna(0)
        .withColumn("risk", F.col("base_risk"))
    )
    edges = materialize(
        account_devices.where(F.col("users") > 1).select("account_id", "field_value")
    )
    by_account = SaltedJoin(edges, "account_id", "field_value")
    by_device = SaltedJoin(edges, "field_value", "account_id")

    shares_device = F.col("own_devices") < F.col("devices")
    device_mean = (F.col("shared_risk") + F.col("own_devices") * F.col("risk")) / F.col(
        "devices"
    )
    next_risk = (1 - damping) * F.col("base_risk") + damping * device_mean
    linked = accounts.where(shares_device)
    checkpoints = []
    for step in range(1, steps + 1):
        device_risk = (
            by_account.join(linked)
            .groupBy("field_value")
            .agg(F.avg("risk").alias("risk"))
        )
        shared_risk = (
            by_device.join(device_risk)
            .groupBy("account_id")
            .agg(F.sum("risk").alias("shared_risk"))
        )
        linked = (
            linked.join(shared_risk, "account_id")
            .withColumn("risk", next_risk)
            .drop("shared_risk")
        )
        if step % _STEPS_PER_WRITE == 0:
            linked = materialize(linked)
            discard(*checkpoints)
            checkpoints = [linked]
    return linked.unionByName(accounts.where(~shares_device)).select(
        "account_id", "base_risk", "risk"
    )


def _drop_null_accounts(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("account_id").isNotNull())


def _unpivot_identifiers(
    transactions: DataFrame, fields: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot ``fields`` to ``field_name`` and ``field_value``, one row per payment and identifier."""
    unpivoted = _drop_null_accounts(transactions).unpivot(
        ["account_id", *extra_cols], list(fields), "field_name", "field_value"
    )
    return unpivoted.where(is_identifier("field_value"))


def _defrauded_accounts(transactions: DataFrame, feedback: DataFrame) -> DataFrame:
    return (
        _drop_null_accounts(confirmed_frauds(transactions, feedback))
        .select("account_id")
        .distinct()
    )


def _account_node() -> Column:
    return F.concat(F.lit(_ACCOUNT_PREFIX), "account_id").alias("node")


def _account_id_from_node(node_col: str) -> Column:
    return F.substr(node_col, F.lit(len(_ACCOUNT_PREFIX) + 1))
