import datetime
import json
import time
from collections import Counter, defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from riskloom.jobs.publishing import (
    publish_payments,
    publish_queue,
    replay_dead_letters,
    triage_dead_letters,
)
from riskloom.jobs.quality_gate import split_by_contract
from riskloom.operators import records
from riskloom.operators.scoring import score_by_event_time
from riskloom.plans.ingest import publish_outbox_queue, publish_transactions
from riskloom.schemas import (
    ALERT,
    DEAD_LETTER,
    ENRICHED,
    LOCATION,
    MESSAGE,
    NESTED_PAYMENT,
    PAYMENT,
)
from riskloom.sources import topics
from riskloom.sources.loads import LOAD_ROWS_SETTING
from riskloom.sources.tables import read_table
from riskloom.sources.topics import JsonLines, KafkaTopic, MessageLog
from tests.compare import assert_same_rows
from tests.made_up import (
    SPECIAL_CHARS_TEXT,
    LAGOS,
    delivered,
    make_df,
    make_message,
    nested,
    payment,
)


def test_published_payloads_round_trip_to_outbox_rows(spark, data_dir):
    expected = []
    for row in read_table(spark, data_dir, "outbox").collect():
        location = (
            row.location.asDict() if row.location else dict.fromkeys(LOCATION.names)
        )
        expected.append([(row.asDict() | location)[name] for name in PAYMENT.names])

    decoded = []
    for msg in publish_transactions(spark, data_dir).collect():
        body = json.loads(msg.payload)
        assert list(body) == PAYMENT.names
        assert (msg.msg_key, *msg[-3:]) == tuple(
            body[name] for name in ("account_id", "transaction_id", "country", "city")
        )
        if len(msg.payload.encode()) > 1_000_000:
            assert (msg.topic, msg.headers) == ("dead-letter", [])
        else:
            assert msg.topic == "raw-transactions"
            assert msg.headers == [
                ("fraud_pattern", body["fraud_pattern"]),
                ("source", "transaction-generator"),
                ("schema_version", "1.0"),
            ]
        for name in ("amount", "latitude", "longitude"):
            body[name] = None if body[name] is None else float(body[name])
        decoded.append(list(body.values()))
    assert_same_rows(decoded, expected)


def test_publish_partitions_by_key_and_preserves_order(spark, tmp_path):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw")
    dlq = MessageLog(spark, f"{tmp_path}/dead")
    for currency in ("first", "second"):
        outbox = [
            nested(payment(account_id=f"a{n % 40}", currency=currency))
            for n in range(120)
        ]
        publish_payments(
            make_df(spark, outbox, NESTED_PAYMENT).repartition(3), raw_topic, dlq
        )

    messages = raw_topic.read().orderBy("seq").collect()
    partitions_by_key = defaultdict(set)
    for msg in messages:
        partitions_by_key[msg.msg_key].add(msg.partition_id)
    assert {len(partition_ids) for partition_ids in partitions_by_key.values()} == {1}
    assert set.union(*partitions_by_key.values()) == set(range(6))
    assert len({msg.seq for msg in messages}) == 240
    assert ["first" in msg.payload for msg in messages] == [True] * 120 + [False] * 120


def test_publish_assigns_contiguous_offsets_without_reading_topic(
    spark, tmp_path, monkeypatch
):
    raw_topic = MessageLog(spark, str(tmp_path))
    messages_df = make_df(
        spark,
        [make_message(n, str(n), msg_key=f"k{n % 9}") for n in range(50)],
        MESSAGE,
    )
    with monkeypatch.context() as patch:
        patch.delattr(MessageLog, "read")
        for batch_df in (messages_df, messages_df.limit(0), messages_df.repartition(4)):
            raw_topic.publish(batch_df)
    messages = raw_topic.read().orderBy("seq").collect()
    offsets_by_partition = defaultdict(list)
    for msg in messages:
        offsets_by_partition[msg.partition_id].append(msg.msg_offset)
    assert [msg.seq for msg in messages] == list(range(1, 101))
    assert [int(msg.payload) for msg in messages[:50]] == list(range(50))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_unwritable_topic_fails_job_without_dead_letters(spark, tmp_path, unruly_dir):
    (tmp_path / "blocked").write_text("a file where the topic's folder should be")
    raw_topic = MessageLog(spark, f"{tmp_path}/blocked/raw")
    dlq = MessageLog(spark, f"{tmp_path}/dead").create()
    for publish, table in (
        (publish_payments, "outbox"),
        (publish_queue, "outbox_queue"),
    ):
        with pytest.raises(Py4JJavaError, match="blocked"):
            publish(read_table(spark, unruly_dir, table), raw_topic, dlq)
    assert dlq.read().isEmpty()


def test_queue_is_published_in_send_order(spark, data_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    queue_rows = read_table(spark, data_dir, "outbox_queue").orderBy("seq").collect()
    published = sorted(
        publish_outbox_queue(spark, data_dir).collect(), key=lambda msg: msg.seq
    )
    next_offsets = Counter()
    key_positions = Counter()
    partition_by_key = {}
    for row, msg in zip(queue_rows, published, strict=True):
        is_exhausted = (row.failed_attempts or 0) > 3
        reason = (
            "too_large"
            if len(msg.payload.encode()) > 10**6
            else is_exhausted and "retries_exhausted"
        )
        assert (msg.seq, msg.msg_key, msg.transaction_id) == (
            row.seq,
            row.account_id,
            row.transaction_id,
        )
        assert json.loads(msg.payload)["merchant_name"] == row.merchant_name
        if reason:
            assert (msg.topic, msg.reason, msg.headers) == ("dead-letter", reason, [])
            assert msg.partition_id == 0
        else:
            assert (msg.topic, msg.reason, len(msg.headers)) == (
                "raw-transactions",
                None,
                3,
            )
        topic_partition = (msg.topic, msg.partition_id)
        key = (msg.topic, msg.msg_key)
        assert (
            msg.msg_offset == next_offsets[topic_partition]
            and 0 <= msg.partition_id < 6
        )
        next_offsets[topic_partition] += 1
        key_positions[key] += 1
        assert msg.key_position == (None if msg.msg_key is None else key_positions[key])
        assert (
            msg.msg_key is None
            or partition_by_key.setdefault(key, topic_partition) == topic_partition
        )


def test_queue_order_and_report_are_independent_of_partitioning_and_prior_loads(
    spark, tmp_path, unruly_dir
):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw")
    dlq = MessageLog(spark, f"{tmp_path}/dead", partitions=1)
    queue_df = read_table(spark, unruly_dir, "outbox_queue")
    input_dfs = queue_df.repartition(7), queue_df.orderBy(F.desc("seq"))
    first, second = (publish_queue(df, raw_topic, dlq, retries=4) for df in input_dfs)

    messages = raw_topic.read(topics.SENT_MESSAGE).orderBy("seq").collect()
    dead_letters = dlq.read(topics.SENT_MESSAGE).orderBy("seq").collect()
    num_bytes = sum(len(msg.payload.encode()) for msg in messages + dead_letters) // 2
    assert (
        first
        == second
        == (
            queue_df.count() - 2,
            2,
            queue_df.count(),
            queue_df.where("is_fraud").count(),
            num_bytes,
        )
    )
    assert [msg.queue_seq for msg in messages] == sorted(
        {msg.queue_seq for msg in messages}
    ) * 2
    assert [msg.seq for msg in messages] == list(range(1, len(messages) + 1))
    assert [(msg.msg_offset, msg.reason) for msg in dead_letters] == [
        (n, "too_large") for n in range(4)
    ]


def test_kafka_publish_splits_keys_across_tasks_and_preserves_order(
    spark, configure, monkeypatch
):
    configure(LOAD_ROWS_SETTING, 100)
    batches = []
    monkeypatch.setattr(
        KafkaTopic, "send", lambda _, df: batches.append(df.rdd.glom().collect())
    )
    queue_df = spark.range(300).selectExpr(
        "id AS queue_seq", "string(id % 3) AS msg_key", "'{}' AS payload"
    )
    topic = KafkaTopic(spark, "kafka://one:9092/raw")
    assert topic.publish(queue_df.repartition(5), {"total": F.count("*")}) == {
        "total": 300
    }
    for key in range(3):
        by_task = [
            [row[0] for row in task if row.msg_key == str(key)]
            for batch in batches
            for task in batch
        ]
        assert sum(by_task, []) == list(range(key, 300, 3))
        assert sum(map(bool, by_task)) == len(batches) == 3


def test_oversized_dead_letter_does_not_block_replay_of_same_id(spark):
    names = ["x" * 1_000_000, "Shop", "Shop"]
    rows = [
        make_message(n, payment(merchant_name=name), letter_id=n)
        for n, name in enumerate(names)
    ]
    triage_df = triage_dead_letters(
        make_df(spark, rows, DEAD_LETTER), make_df(spark, [], MESSAGE)
    )
    outcomes = [row.outcome for row in triage_df.orderBy("letter_id").collect()]
    assert outcomes == ["too_large", "replayed", "duplicate"]


def test_size_limit_is_inclusive_and_measured_in_bytes(spark, tmp_path):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw")
    dlq = MessageLog(spark, f"{tmp_path}/dead")
    size = len(json.dumps(payment(city="e"), separators=(",", ":")))
    outbox_df = make_df(
        spark, [nested(payment(city=city)) for city in "eé"], NESTED_PAYMENT
    )
    assert publish_payments(outbox_df, raw_topic, dlq, max_bytes=size) == (
        1,
        1,
        2,
        0,
        2 * size + 1,
    )
    [dead_letter] = topics.read_dead_letters(spark, f"{tmp_path}/dead").collect()
    assert "é" in dead_letter.payload and dead_letter.letter_id is not None


def test_dead_letters_are_replayed_once(spark, tmp_path):
    raw_topic = MessageLog(spark, f"{tmp_path}/raw")
    quarantine = JsonLines(spark, f"{tmp_path}/aside")
    raw_topic.publish(
        make_df(spark, [make_message(1, payment(transaction_id="arrived"))], MESSAGE)
    )
    # The last payload is deliberately malformed JSON.
    payloads = [
        payment(transaction_id=txn_id) for txn_id in ("arrived", "lost", "lost", "")
    ] + ["{oops"]
    rows = [
        make_message(n, payload, letter_id=n, msg_key="key")
        for n, payload in enumerate(payloads)
    ]
    dead_letters_df = make_df(spark, rows, DEAD_LETTER)

    def replay_and_get_outcomes():
        triage_df = replay_dead_letters(
            dead_letters_df, raw_topic.read(), raw_topic, quarantine
        )
        return [row.outcome for row in triage_df.orderBy("letter_id").collect()]

    assert replay_and_get_outcomes() == [
        "delivered",
        "replayed",
        "duplicate",
        "no_id",
        "unreadable",
    ]
    assert sorted(
        json.loads(row.payload)["letter_id"] for row in quarantine.read().collect()
    ) == [3, 4]
    assert replay_and_get_outcomes() == [
        "delivered",
        "delivered",
        "delivered",
        "no_id",
        "unreadable",
    ]
    replayed = (
        raw_topic.read().orderBy("seq").select("msg_key", "payload").collect()[1:]
    )
    assert replayed == [("key", rows[1]["payload"])]


def test_valid_and_rejected_payments_go_to_separate_outputs(spark, tmp_path):
    rows = delivered(
        [payment(amount=-5.0, city=""), payment(card_id=None, fraud_pattern="None")]
    )
    violations_df = split_by_contract(
        make_df(spark, rows), f"{tmp_path}/valid", f"{tmp_path}/rejected"
    )
    assert violations_df.collect() == [
        (2, "card_id", "null"),
        (2, "fraud_pattern", "unknown_value"),
    ]
    for subdir, seq in (("valid", 1), ("rejected", 2)):
        assert spark.read.parquet(f"{tmp_path}/{subdir}").select("seq").collect() == [
            (seq,)
        ]


@pytest.fixture(scope="module")
def flagged(spark):
    row = payment(
        0, 9000.0, LAGOS, card_id=None, is_fraud=None, merchant_name=SPECIAL_CHARS_TEXT
    )
    return score_by_event_time(make_df(spark, delivered([row])))


@pytest.mark.parametrize(
    "shape, schema, fields",
    [(records.enriched, ENRICHED, 24), (records.alerts, ALERT, 15)],
)
def test_feed_writes_one_json_line_per_row_with_fixed_schema(
    spark, tmp_path, flagged, shape, schema, fields
):
    JsonLines(spark, str(tmp_path)).publish(records.to_feed(shape(flagged)))
    [line] = b"".join(
        file.read_bytes() for file in tmp_path.glob("part-*")
    ).splitlines()
    body = json.loads(line)
    assert list(body) == schema.names and len(body) == fields
    assert (body["card_id"], body["merchant_name"]) == ("", SPECIAL_CHARS_TEXT)
    assert None not in body.values()


def test_versioned_alerts_preserve_nulls_and_add_timestamp_and_version(flagged):
    alert = records.versioned_alerts(flagged, "2.1.0").first()
    assert (alert.card_id, alert.detection_version) == (None, "2.1.0")
    assert alert.detection_timestamp == pytest.approx(time.time() * 1000, abs=60_000)


def test_deduplicate_alerts_keeps_first_per_id_and_all_missing_ids(spark):
    ids = ["x", None, "", "x", "X", None, ""]
    alerts_df = spark.createDataFrame(
        list(enumerate(ids)), "seq long, transaction_id string"
    )
    assert sorted(
        row.seq for row in records.deduplicate_alerts(alerts_df).collect()
    ) == [0, 1, 2, 4, 5, 6]


def test_conform_to_schema_fills_missing_columns(spark):
    row = records.conform_to_schema(
        spark.createDataFrame([(3, "x")], "amount int, other string"), ALERT
    ).first()
    assert (row.amount, row.city, row.timestamp_ms, row.fraud_detected) == (
        3.0,
        "",
        0,
        False,
    )
    assert row.fraud_reasons == []


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = topics.open_keyed_topic(spark, "kafka://one:9092,two:9092/raw-transactions")
    assert topic.read_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (
        topic.read_options["subscribe"]
        == topic.write_options["topic"]
        == "raw-transactions"
    )
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.write_options["kafka.acks"] == "all"
    with pytest.raises(ValueError):
        KafkaTopic(spark, "kafka://one:9092")


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = records.to_messages(
        make_df(spark, [payment(fraud_pattern=None, city="é")], PAYMENT)
    )
    kafka_df = topics.to_kafka_records(sent_df).selectExpr(
        "CAST(key AS binary) AS key",
        "CAST(value AS binary) AS value",
        "headers",
        "inline(array((0, 7L), (5, 7L), (0, 8L))) AS (partition, offset)",
        f"timestamp'{datetime.datetime.fromtimestamp(2, datetime.UTC)}' AS timestamp",
    )
    received_df = topics.from_kafka_records(kafka_df)
    assert received_df.schema.simpleString() == MESSAGE.simpleString()
    assert received_df.select(*sent_df.columns).collect() == sent_df.collect() * 3
    metadata = (
        received_df.orderBy("seq")
        .select("partition_id", "msg_offset", "arrival_ms")
        .collect()
    )
    assert metadata == [(0, 7, 2000), (5, 7, 2000), (0, 8, 2000)]
