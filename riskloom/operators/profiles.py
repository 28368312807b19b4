"""Baseline account profiles, derived from transaction history or declared in the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.geo import haversine_km
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.values import is_identifier
from riskloom.operators.skew import look_up
from riskloom.operators.validation import scorable
from riskloom.schemas import ACCOUNT


def account_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each account's mean amount and its most frequent location, card and device.

    Ties are broken by earliest arrival. Home coordinates come from the first payment made at the
    most frequent location.
    """
    grouping_sets = [
        ("account_id", "country", "city"),
        ("account_id", "card_id"),
        ("account_id", "device_id"),
    ]
    usage_stats = (
        scorable(transactions)
        .groupingSets(
            grouping_sets, "account_id", "country", "city", "card_id", "device_id"
        )
        .agg(
            F.count("*").alias("uses"),
            F.min("seq").alias("first_seq"),
            F.sum("amount").alias("spent"),
            F.min_by("latitude", "seq").alias("home_lat"),
            F.min_by("longitude", "seq").alias("home_lon"),
        )
    )
    # Scorable payments always have a country, so it is null only in the card and device grouping sets.
    is_location = F.col("country").isNotNull()

    def most_frequent(value: Column, condition: Column) -> Column:
        return F.min_by(value, F.when(condition, F.struct(-F.col("uses"), "first_seq")))

    home = F.struct(
        F.col("country").alias("home_country"),
        F.col("city").alias("home_city"),
        "home_lat",
        "home_lon",
    )
    payment_count = F.sum(F.when(is_location, F.col("uses")))
    return (
        usage_stats.groupBy("account_id")
        .agg(
            payment_count.alias("txns"),
            (F.sum(F.when(is_location, F.col("spent"))) / payment_count).alias(
                "avg_txn_amount"
            ),
            most_frequent(home, is_location).alias("home"),
            most_frequent(F.col("card_id"), is_identifier("card_id")).alias("card_id"),
            most_frequent(F.col("device_id"), is_identifier("device_id")).alias(
                "device_id"
            ),
        )
        .select(
            "account_id", "txns", "avg_txn_amount", "home.*", "card_id", "device_id"
        )
    )


def build_registry_updates(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build an updated registry row for each profiled account.

    Home location and mean amount come from the profile. Card and device fall back to the registry
    values if none was observed. The watch-list flag is always preserved.
    """
    existing = registry.select("account_id", F.struct(*ACCOUNT.names).alias("declared"))
    return (
        profiles.join(existing, "account_id", "left")
        .withColumns(
            {
                "card_id": F.coalesce("card_id", "declared.card_id"),
                "device_id": F.coalesce("device_id", "declared.device_id"),
                "is_high_risk": F.col("declared").isNotNull()
                & F.col("declared.is_high_risk"),
            }
        )
        .select(*ACCOUNT.names)
    )


def distance_from_home(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each scorable payment with its account's registered home, device and mean amount."""
    baselines = registry.select(
        "account_id",
        "is_high_risk",
        "home_country",
        F.lit(True).alias("registered"),
        F.col("device_id").alias("home_device"),
        *(
            finite_or_null(F.col(c)).alias(c)
            for c in ("home_lat", "home_lon", "avg_txn_amount")
        ),
    )
    avg_amount = F.col("avg_txn_amount")
    coordinates = map(F.col, ("home_lat", "home_lon", "latitude", "longitude"))
    return scorable(look_up(transactions, baselines, "account_id")).select(
        "seq",
        "account_id",
        F.col("registered").isNotNull().alias("registered"),
        "is_high_risk",
        (F.col("country") != F.col("home_country")).alias("abroad"),
        (F.col("device_id") != F.col("home_device")).alias("other_device"),
        haversine_km(*coordinates).alias("km_from_home"),
        F.when(avg_amount > 0, F.col("amount") / avg_amount).alias("spend_ratio"),
    )
