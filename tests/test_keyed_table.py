import shutil

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.account_state import export_account_state
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.operators.timeline import SLICE_COLUMN
from riskloom.schemas import LONG, TEXT, build_schema
from riskloom.sources import keyed
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.streaming.batches import StreamRun
from riskloom.streaming.scorer import LiveScorer
from tests.made_up import delivered, make_df, payment

SCHEMA = build_schema(seq=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.create_if_missing(spark, f"{tmp_path}/table", SCHEMA, ["seq"])


def rows(spark, start, end, value="x"):
    return spark.range(start, end, 1, 2).toDF("seq").withColumn("value", F.lit(value))


def values(df):
    return "".join(row.value for row in sorted(df.collect()))


def find_table_scans(plan, is_shuffled=False) -> list[tuple[bool, bool]]:
    """Return (is_bucketed, is_shuffled) for each catalog table scan in the physical plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return find_table_scans(plan.executedPlan())
    if "spark_catalog" in name:
        return [(plan.bucketedScan(), is_shuffled)]
    child_plans = (children.apply(i) for i in range(children.size()))
    return [
        scan
        for child in child_plans
        for scan in find_table_scans(child, is_shuffled or "Exchange" in name)
    ]


def test_upserts_replace_by_key_and_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LOADS", 3)
    expected = ["aaa", "abbb", "abccc", "abcddd", "abcdeee"]
    lookup_keys = rows(spark, 1, 4)
    for start, value in enumerate("abcde"):
        table.upsert(rows(spark, start, start + 3, value))
        assert values(table.read()) == expected[start]
        assert (
            values(table.read_matching(lookup_keys.union(lookup_keys)))
            == expected[start][1:4]
        )
    assert [values(table.read(version)) for version in (0, 2, 4)] == [
        "",
        "abbb",
        "abcddd",
    ]
    assert [
        len(table.superseded_folders(keep_versions)) for keep_versions in (1, 2, 4, 9)
    ] == [6, 3, 0, 0]


def test_upsert_applies_each_batch_once_per_stream(spark, table):
    for batch in (
        Batch("one", 0),
        Batch("one", 0),
        Batch("one", 1),
        Batch("two", -5),
        Batch("one", 0),
    ):
        table.upsert(
            rows(spark, table.version(), table.version() + 1, batch.stream_id[0]), batch
        )
    assert values(table.read()) == "oot"


def test_compaction_preserves_concurrent_upsert(spark, table):
    def transform_with_concurrent_upsert(df):
        table.upsert(rows(spark, 1, 3, "n"))
        return df.withColumn("value", F.upper("value"))

    table.upsert(rows(spark, 0, 2, "a"))
    snapshot = table.read()
    table.fold(transform_with_concurrent_upsert)
    assert (values(table.read()), values(snapshot)) == ("Ann", "aa")


def test_table_can_be_reopened_from_copied_folder(spark, tmp_path, table, configure):
    for batch_id, value in enumerate("ab"):
        table.upsert(rows(spark, 20 * batch_id, 40, value), Batch("stream", batch_id))
    table.fold()
    superseded = {folder.rpartition("/")[2] for folder in table.superseded_folders(1)}
    shutil.copytree(tmp_path / "table", tmp_path / "copy", ignore=lambda *_: superseded)
    configure("spark.sql.shuffle.partitions", 3)
    table_copy = KeyedTable.create_if_missing(
        spark, f"{tmp_path}/copy", SCHEMA, ["seq"]
    )
    table_copy.insert_new(rows(spark, 0, 41, "c"))
    assert (
        table_copy.includes(Batch("stream", 1))
        and values(table_copy.read()) == "a" * 20 + "b" * 20 + "c"
    )
    with pytest.raises(ValueError, match="another table"):
        KeyedTable.create_if_missing(spark, f"{tmp_path}/copy", SCHEMA, ["value"])


def test_read_raises_on_missing_load(spark, tmp_path, table):
    for start in range(2):
        table.upsert(rows(spark, start, start + 1))
    [first_load_dir] = tmp_path.glob("table/rows/load_id=*001_0_*")
    shutil.rmtree(first_load_dir)
    with pytest.raises(FileNotFoundError, match="version 2"):
        table.read()


def test_large_batch_avoids_state_shuffle_and_splits_hot_key(
    spark, tmp_path, configure
):
    payments = [payment(account_id=f"a{i}") for i in range(20_000)]
    state = export_account_state(
        make_df(spark, delivered(payments)), f"{tmp_path}/saved"
    ).read()
    scorer = LiveScorer(spark, StreamRun(str(tmp_path)), initial_state=state)
    executions = []
    scorer.state.upsert(state.limit(100))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 19)
    configure(HOT_KEY_ROWS_SETTING, 2000)
    batch = make_df(spark, delivered(payments[:10_000] + payments[:1] * 5000))

    assert find_table_scans(
        scorer.state.read_matching(batch)._jdf.queryExecution().executedPlan()
    ) == [(True, False)]
    scorer.score(
        batch,
        Batch("stream", 0),
        lambda scored, _: executions.append(scored._jdf.queryExecution()),
    )
    assert SLICE_COLUMN in executions[0].analyzed().toString()
    counts = scorer.state.read().groupBy("txn_count_lifetime").count()
    assert dict(counts.collect()) == {1: 10_000, 2: 9999, 5002: 1}
    assert scorer.state.changes().where("version = 3").count() == 10_000
