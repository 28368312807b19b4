import pytest

from riskloom.operators import commits
from riskloom.operators.commits import get_committed_rows, count_message_copies
from riskloom.operators.skew import SALT_COLUMN
from riskloom.plans import tables, tables_sql
from riskloom.schemas import SCORE_COMMIT
from tests.compare import assert_matches_sql

# File 1 is logged three times, 2 has an incomplete commit followed by a completed one,
# 3 is never committed, 4 is missing from the log and 5 has no rows.
COMMIT_LOG = [
    (7, 100, 1),
    (7, 100, 1),
    (6, 100, 1),
    (1, None, 2),
    (9, 50, 2),
    (8, None, 3),
]
COMMIT_LOG += [(5, 10, 5), (4, 10, None)]
ROWS = [
    (10, 1, 1),
    (11, 1, 2),
    (12, 1, 2),
    (13, 2, 1),
    (9, 3, 1),
    (14, 3, 3),
    (15, 4, 3),
]


@pytest.fixture
def crashed(spark):
    return spark.createDataFrame(
        ROWS, ["row_id", "file_id", "seq"]
    ), spark.createDataFrame(COMMIT_LOG, SCORE_COMMIT)


@pytest.mark.parametrize(
    "as_of_ms, visible", [(49, 0), (50, 1), (99, 1), (100, 4), (None, 4)]
)
def test_file_is_visible_without_duplicates_from_first_completed_commit(
    crashed, as_of_ms, visible
):
    committed_df = get_committed_rows(*crashed, as_of_ms).select(
        "committed_ms", "commit_id", "row_id"
    )
    assert (
        sorted(committed_df.collect())
        == [(50, 9, 13), (100, 6, 10), (100, 6, 11), (100, 6, 12)][:visible]
    )


def test_deduplication_keeps_earliest_committed_copy(crashed):
    copy_counts = sorted(count_message_copies(*crashed).collect())
    assert copy_counts == [(1, 3, 2, (13, 1)), (2, 2, 2, (11, 2)), (3, 2, 0, None)]


def test_snapshot_read_avoids_shuffle_and_pushes_down_filters(
    spark, unruly_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables.read_committed_scores(spark, unruly_dir)
    spark.sql("SELECT seq FROM scores_as_of WHERE country = 'NG'").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(country,NG)" in plan and "hashpartitioning" not in plan


def test_uses_salted_join_when_log_exceeds_broadcast_limit(
    spark, unruly_dir, small_slices, monkeypatch, capsys
):
    monkeypatch.setattr(commits, "MAX_BROADCAST_FILES", 0)
    snapshots_df = tables.read_committed_scores(spark, unruly_dir)
    snapshots_df.explain()
    assert SALT_COLUMN in capsys.readouterr().out
    assert_matches_sql(snapshots_df, unruly_dir, tables_sql.COMMITTED_SNAPSHOTS_SQL)
    recovered_df = tables.recover_score_table(spark, unruly_dir)
    assert_matches_sql(recovered_df, unruly_dir, tables_sql.RECOVERED_MESSAGES_SQL)
