from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.schemas import LONG, TEXT, build_schema
from riskloom.sources.catalog import (
    CatalogTable,
    TableReplacedError,
    build_iceberg_rest_config,
)
from riskloom.sources.files import SharedPath
from riskloom.sources.loads import Batch, stage_by_load, stage_in_order
from riskloom.sources.versioned import ConcurrentModificationError, VersionedTable

SCHEMA = build_schema(seq=LONG, value=TEXT)


@pytest.fixture
def rows(spark):
    def make_rows(start, end, value="x"):
        return (
            spark.range(start, end, 1, 2).toDF("seq").withColumn("value", F.lit(value))
        )

    return make_rows


@pytest.fixture
def log(spark, tmp_path):
    return VersionedTable.create_if_missing(spark, str(tmp_path), SCHEMA)


def values(df):
    return "".join(row.value for row in df.orderBy("seq", "value").collect())


def count_files(table):
    return sum(map(len, table.file_sizes().values()))


def inject_concurrent_commit(table, monkeypatch, concurrent_commit):
    """Patch ``table`` to run ``concurrent_commit`` after writing its files but before committing them."""
    original_write = table._write

    def patched_write(df):
        folder = original_write(df)
        concurrent_commit()
        return folder

    monkeypatch.setattr(table, "_write", patched_write)


def test_time_travel_reads_earlier_versions(log, rows):
    log.append(rows(0, 2, "a"), note="first")
    snapshot_df = log.read()
    log.append(rows(1, 3, "b"))
    assert [values(log.read(version)) for version in range(3)] == ["", "aa", "aabb"]
    assert values(snapshot_df) == "aa"
    assert [(c.operation, c.note) for c in log.history()[1:]] == [
        ("append", "first"),
        ("append", None),
    ]
    with pytest.raises(FileNotFoundError):
        log.read(3)


def test_failed_write_commits_no_rows(log, rows):
    failing_df = rows(0, 4).withColumn(
        "value", F.when(F.col("seq") == 3, F.raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        log.append(failing_df.withColumn("value", F.col("value").cast("string")))
    assert log.read().isEmpty() and log.commit().version == 0


def test_batch_append_is_idempotent_per_stream(log, rows):
    for batch in (
        Batch("one", 0),
        Batch("one", 0),
        Batch("one", 1),
        Batch("two", -5),
        Batch("one", 0),
    ):
        log.append(rows(0, 1, batch.stream_id[0]), batch)
    assert values(log.read()) == "oot"


def test_concurrent_appends_all_commit(spark, log, rows):
    workspace.run_concurrently(
        spark, *(lambda n=n: log.append(rows(n, n + 1)) for n in range(6))
    )
    assert (log.commit().version, log.read().count()) == (6, 6)


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    for name in map(str, range(20)):
        claims = (
            partial(folder.claim, name, "owner", str(writer_id))
            for writer_id in range(8)
        )
        results = workspace.run_concurrently(spark, *claims)
        assert results.count(True) == 1
        assert (folder / name / "owner").read_text() == str(results.index(True))
    assert not list(tmp_path.rglob("_*"))


def test_compaction_allows_concurrent_reads_and_appends(
    spark, tmp_path, log, rows, monkeypatch
):
    for start in range(0, 8, 2):
        log.append(rows(start, start + 2), Batch("stream", start))
    snapshot_df = log.read()
    writer = VersionedTable(spark, str(tmp_path))
    inject_concurrent_commit(log, monkeypatch, lambda: writer.append(rows(8, 10, "n")))
    assert count_files(log) == 8

    assert log.compact(sort_by=["seq"])

    assert (values(log.read()), count_files(log)) == ("xxxxxxxxnn", 3)
    assert values(snapshot_df) == "xxxxxxxx"
    assert log.commit().includes(Batch("stream", 6))


def test_compaction_skips_large_and_already_compacted_files(log, rows):
    log.append(rows(0, 100_000))
    log.append(rows(0, 2))
    log.append(rows(2, 4))
    large_folder = log.commit().folders[0]
    assert log.compact(file_bytes=100_000)
    assert large_folder in log.commit().folders and count_files(log) == 3
    assert not log.compact(file_bytes=100_000)
    assert log.read().count() == 100_004


def test_concurrent_compactions_do_not_duplicate_rows(
    spark, tmp_path, log, rows, monkeypatch
):
    log.append(rows(0, 4))
    inject_concurrent_commit(
        log, monkeypatch, VersionedTable(spark, str(tmp_path)).compact
    )
    with pytest.raises(ConcurrentModificationError):
        log.compact()
    assert log.read().count() == 4


def test_versioned_table_enforces_schema(spark, tmp_path, log, rows):
    with pytest.raises(ValueError):
        VersionedTable.create_if_missing(spark, str(tmp_path), build_schema(seq=LONG))
    with pytest.raises(PySparkException):
        log.append(rows(0, 1).drop("value"))


def test_catalog_table_handles_restarts_and_retries(spark, rows):
    table = CatalogTable(spark, "catalog_test.scores").create(SCHEMA)
    table.append(rows(0, 2, "a"), Batch("stream", 0))
    table.create(SCHEMA).append(rows(0, 3, "b"), Batch("stream", 0))
    assert values(spark.sql("SELECT * FROM catalog_test.scores")) == "bbb"
    for batch in (
        Batch("stream", 1),
        Batch("stream", 1),
        Batch("other", 0),
        Batch("other", 0),
    ):
        table.append(rows(0, 1, batch.stream_id[0]), batch)
    assert values(table.read()) == "bosbb"
    assert all(name.endswith(".snappy.parquet") for name in table.read().inputFiles())
    assert table.create(SCHEMA, replace=True).read().isEmpty()


def test_retry_overwrites_own_partition_without_reading_others(
    spark, tmp_path, rows, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "static")
    table = CatalogTable.in_folder(spark, f"{tmp_path}/my scores", SCHEMA)
    for batch_id in range(2):
        table.append(rows(0, 3, "a"), Batch("stream", batch_id))
    other_files = list(tmp_path.glob("my scores/load_id=0_stream/*.parquet"))
    for file in other_files:
        file.write_text("made-up damage that any read would trip over")
    table.append(rows(0, 2, "b"), Batch("stream", 1))
    assert values(table.read().where("load_id = '1_stream'")) == "bb"
    assert other_files and all(
        file.read_text().startswith("made-up") for file in other_files
    )


def test_failed_load_leaves_table_unchanged(spark, tmp_path, rows):
    table = CatalogTable.in_folder(spark, str(tmp_path), SCHEMA)
    table.append(rows(0, 2, "a"), Batch("stream", 0))
    failing_df = rows(0, 4).withColumn(
        "value", F.when(F.col("seq") == 3, F.raise_error("lost")).cast("string")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, Batch("stream", 0))
    spark.sql(f"DROP TABLE {table.name}")
    assert values(CatalogTable.in_folder(spark, str(tmp_path), SCHEMA).read()) == "aa"


def test_append_rejects_replaced_or_unpartitioned_table(spark, rows):
    writer = CatalogTable(spark, "catalog_test.replaced").create(SCHEMA)
    writer.append(rows(0, 1))
    CatalogTable(spark, writer.name).replace(SCHEMA)
    with pytest.raises(TableReplacedError):
        writer.append(rows(0, 1))
    rows(0, 2).withColumn("load_id", F.lit("old")).write.saveAsTable(
        "catalog_test.foreign"
    )
    with pytest.raises(ValueError, match="not partitioned by load"):
        CatalogTable(spark, "catalog_test.foreign").append(rows(0, 1))


def test_builds_iceberg_rest_config():
    config = build_iceberg_rest_config(
        "lake", "http://catalog.test", "s3://w", "http://store.test"
    )
    assert config["spark.sql.catalog.lake.type"] == "rest"
    assert config["spark.sql.catalog.lake.s3.endpoint"] == "http://store.test"


@pytest.mark.parametrize("size, loads", [(0, 0), (1, 1), (2, 2), (300, 3)])
def test_loads_are_consecutive_and_complete(spark, rows, size, loads):
    folders = stage_in_order(rows(0, size).repartition(4), "seq", min_loads=3)
    seqs_per_load = [
        sorted(row.seq for row in spark.read.parquet(folder).collect())
        for folder in folders
    ]
    assert len(seqs_per_load) == loads
    assert sum(seqs_per_load, []) == list(range(size))


def test_sorted_input_is_staged_as_multiple_files_per_load(spark, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    file_counts = [
        len(spark.read.parquet(path).inputFiles())
        for path in stage_in_order(rows(0, 400), "seq")
    ]
    assert len(file_counts) == 2 and min(file_counts) > 1


def test_staging_without_spread_preserves_input_partitioning(spark):
    input_df = spark.range(0, 400, 1, 4).selectExpr(
        "id % 100 AS seq", "spark_partition_id() AS task"
    )
    first_df, second_df = map(
        spark.read.parquet, stage_in_order(input_df, "seq", spread=False)
    )
    for load_df in (first_df, second_df):
        tasks_by_file_df = load_df.groupBy("_metadata.file_name").agg(
            F.collect_set("task")
        )
        assert sorted(tasks for _, tasks in tasks_by_file_df.collect()) == [
            [0],
            [1],
            [2],
            [3],
        ]
    assert sorted(first_df.collect()) + sorted(second_df.collect()) == sorted(
        input_df.collect()
    )


@pytest.mark.parametrize("loads, files", [(2, 6), (40, 40)])
def test_loads_get_one_file_per_task_only_when_load_count_is_small(spark, loads, files):
    folders = stage_by_load(
        spark.range(0, 120, 1, 3), F.col("id") % loads, spread=False
    )
    staged_df = spark.read.parquet(*folders.values())
    assert list(folders) == list(range(loads))
    assert (len(staged_df.inputFiles()), staged_df.count()) == (files, 120)


def test_scratch_folder_is_under_shared_root(spark):
    assert workspace.scratch_folder(spark, "test").startswith(
        workspace.shared_root(spark)
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
