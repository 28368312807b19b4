"""Test that repeated score table handovers from the backfill to the streaming job lose no rows."""

from dataclasses import replace

import pytest

from riskloom.jobs.handover import mark_backfill_complete, prepare_handover
from riskloom.jobs.score_tables import rebuild_score_table
from riskloom.schemas import MESSAGE
from riskloom.sources.catalog import CatalogTable
from riskloom.sources.topics import JsonLines, MessageLog
from riskloom.streaming.batches import StreamRun
from riskloom.streaming.ordered import open_ordered_source
from riskloom.streaming.scoring_job import Outputs, start_scoring_job
from tests.made_up import START_MS, delivered, make_df, make_message, payment


@pytest.fixture
def raw(spark, tmp_path):
    topic = MessageLog(spark, f"{tmp_path}/raw")
    topic.publish(
        make_df(
            spark,
            [make_message(n, payment(n), msg_key="a") for n in range(1, 7)],
            MESSAGE,
        )
    )
    return topic


def test_repeated_handovers_on_same_checkpoint_produce_complete_table(
    spark, tmp_path, raw
):
    archive = make_df(spark, delivered([payment(0)]))
    run = StreamRun(f"{tmp_path}/cp", until_caught_up=True)
    expected = [("archive", 1, 1), *(("topic", seq, seq + 1) for seq in range(1, 7))]
    for cutover, live_runs in ((3, 1), (3, 2), (1, 1)):
        table = CatalogTable(spark, "handover_test.scores")
        outputs = replace(Outputs.in_folder(spark, str(tmp_path)), scores=table)
        rebuild_score_table(archive, raw, table, outputs.quarantine, cutover=cutover)
        for _ in range(live_runs):
            scorer, is_unscored = prepare_handover(table, raw.address, run)
            start_scoring_job(
                open_ordered_source(raw).where(is_unscored), outputs, scorer
            ).awaitTermination()
            assert (
                sorted(
                    table.read().select("origin", "seq", "txn_count_lifetime").collect()
                )
                == expected
            )
    assert outputs.offsets.unread(raw.read()).isEmpty()
    outputs.offsets.register(raw.read(), is_unscored)
    assert outputs.offsets.unread(raw.read()).count() == 5


def test_handover_rejects_failed_backfill(spark, tmp_path, raw, monkeypatch):
    table = CatalogTable(spark, "handover_test.failed")
    quarantine = JsonLines(spark, f"{tmp_path}/aside")
    monkeypatch.delattr(JsonLines, "publish")
    with pytest.raises(AttributeError):
        rebuild_score_table(make_df(spark, []), raw, table, quarantine)
    with pytest.raises(RuntimeError, match="has not finished"):
        prepare_handover(table, raw.address, StreamRun(str(tmp_path)))


def test_topic_recreated_at_same_address_is_fully_scored(spark, tmp_path):
    table = CatalogTable(spark, "handover_test.remade").create()
    mark_backfill_complete(
        table, "topic", make_df(spark, [make_message(5, "")], MESSAGE)
    )
    messages = [
        make_message(5, "covered"),
        make_message(6, "next"),
        make_message(1, "remade", arrival_ms=START_MS + 99),
    ]
    messages.append(make_message(2, "new partition", partition_id=1))
    handover = prepare_handover(table, "topic", StreamRun(str(tmp_path)))
    unscored = make_df(spark, messages, MESSAGE).where(handover.unscored)
    assert [row.payload for row in unscored.collect()] == [
        "next",
        "remade",
        "new partition",
    ]
