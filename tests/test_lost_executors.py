"""Test that results do not depend on executor-local data."""

import pytest

from riskloom import workspace
from riskloom.plans import all_plans, investigation_sql, tables_sql
from tests.compare import assert_matches_sql


def lose_executor_data(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    sc = spark.sparkContext
    spark_env = sc._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name, statement",
    [
        ("account_rings", investigation_sql.ACCOUNT_RINGS),
        ("correct_late_scores", tables_sql.SCORE_CORRECTIONS_SQL),
    ],
    ids=["iterative", "stored table"],
)
def test_recovers_from_executor_loss_after_each_step(
    spark, unruly_dir, monkeypatch, name, statement
):
    original_write_and_read = workspace.write_and_read

    def write_with_executor_loss(df, path):
        materialized_df = original_write_and_read(df, path)
        lose_executor_data(spark)
        return materialized_df

    monkeypatch.setattr(workspace, "write_and_read", write_with_executor_loss)
    result = all_plans()[name](spark, unruly_dir)
    assert result.collect()
    lose_executor_data(spark)
    assert_matches_sql(result, unruly_dir, statement)
