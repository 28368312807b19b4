"""Plans for account behaviour profiles and anomalies that the default score does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import behaviour, profiles
from riskloom.plans.inputs import transactions
from riskloom.sources.tables import read_table


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's home location, usual card and device, and mean spend."""
    return profiles.account_profiles(transactions(spark, data_dir))


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each payment deviates from the account holder's registered profile."""
    accounts = read_table(spark, data_dir, "accounts")
    return profiles.distance_from_home(transactions(spark, data_dir), accounts)


def unseen_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments from a country that is new to the account."""
    return behaviour.unseen_country(transactions(spark, data_dir))


def account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value payments from a device that is new to the account."""
    return behaviour.account_takeover(transactions(spark, data_dir))


def personal_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts more than three standard deviations above the account's historical mean."""
    return behaviour.personal_amount_outliers(transactions(spark, data_dir))


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of rapid payments, with their length, total amount and spread across merchants."""
    return behaviour.velocity_bursts(transactions(spark, data_dir))


def card_testing_cashouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments that follow at least five micro-payments within ten minutes."""
    return behaviour.card_testing_cashouts(transactions(spark, data_dir))


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize border crossings within 30 minutes by country pair, with impossible travel frequency."""
    return behaviour.travel_corridors(transactions(spark, data_dir))
