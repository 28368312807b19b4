import pytest
from pyspark.sql import functions as F

from riskloom.cli import main
from riskloom.jobs import load_compaction
from riskloom.jobs.load_compaction import compact_loads, list_replaced_folders
from riskloom.schemas import LONG, TEXT, build_schema
from riskloom.sources.catalog import CatalogTable
from riskloom.sources.loads import Batch

SCHEMA = build_schema(seq=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with three loads, each holding four rows across four files."""
    table = CatalogTable(spark, "compaction_test.scores").replace(
        SCHEMA, f"{tmp_path}/my scores"
    )
    for batch_id, value in enumerate("abc"):
        write_batch(table, batch_id, value)
    return table


def write_batch(table, batch_id, value):
    df = table.spark.range(4 * batch_id, 4 * batch_id + 4, 1, 4).toDF("seq")
    table.append(df.withColumn("value", F.lit(value)), Batch("stream", batch_id))


def values(df):
    return "".join(row.value for row in sorted(df.collect()))


def test_compaction_preserves_rows_and_files_of_active_readers(table):
    snapshot = table.read()
    expected = sorted(snapshot.collect())
    assert compact_loads(table, ["seq"], loads_per_job=2) == (12, 3)
    assert sorted(table.read().collect()) == sorted(snapshot.collect()) == expected
    assert len(table.read().inputFiles()) == 3
    table.create(SCHEMA)
    assert compact_loads(table, ["seq"]) == (3, 3)


def test_retried_batch_replaces_compacted_load(table):
    compact_loads(table, ["seq"])
    write_batch(table, 2, "r")
    assert values(table.read()) == "aaaabbbbrrrr"


def test_compaction_preserves_concurrent_stream_writes(table, monkeypatch):
    original_rewrite = load_compaction._rewrite

    def rewrite_with_concurrent_writes(*args):
        folders = original_rewrite(*args)
        write_batch(table, 2, "r")
        write_batch(table, 3, "n")
        return folders

    monkeypatch.setattr(load_compaction, "_rewrite", rewrite_with_concurrent_writes)
    assert compact_loads(table, ["seq"]) == (12, 6)
    assert values(table.read()) == "aaaabbbbrrrrnnnn"


def test_compaction_can_be_retried_after_partial_failure(table, monkeypatch):
    original_relocate = table.relocate_load

    def relocate_then_crash(*args):
        original_relocate(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(table, "relocate_load", relocate_then_crash)
        compact_loads(table, ["seq"])
    assert values(table.read()) == "aaaabbbbcccc"
    assert compact_loads(table, ["seq"]) == (9, 3)
    assert values(table.read()) == "aaaabbbbcccc"


def test_only_unreferenced_folders_are_listed_as_replaced(tmp_path, table, capsys):
    assert list_replaced_folders(table) == []
    compact_loads(table, ["seq"])
    write_batch(table, 2, "r")
    write_batch(table, 3, "n")
    assert main(["list-replaced", "--table", table.name]) == 0
    names = [line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()]
    assert {"load_id=0_stream", "load_id=1_stream"} <= set(
        names
    ) and "load_id=3_stream" not in names
    files = [
        file
        for name in names
        for file in tmp_path.glob(f"my scores/*/{name}/*.parquet")
    ]
    for file in files:
        file.write_text("made-up damage that any read would trip over")
    assert len(files) >= 8 and values(table.read()) == "aaaabbbbrrrrnnnn"


def test_compaction_skips_large_files_and_empty_tables(spark, tmp_path, table):
    assert compact_loads(table, ["seq"], file_bytes=100) == (12, 12)
    assert compact_loads(table.replace(SCHEMA, str(tmp_path))) == (0, 0)


def test_compaction_rejects_path_based_and_iceberg_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="would forget"):
        compact_loads(CatalogTable.in_folder(spark, str(tmp_path), SCHEMA))
    with pytest.raises(ValueError, match="procedures of iceberg"):
        compact_loads(CatalogTable(spark, "lake.scores", "iceberg"))
