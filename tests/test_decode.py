"""Tests for message decoding. All corrupted payloads are synthetic."""

import json

import pytest

from riskloom.operators.decode import accepted, decode_messages, rejected
from riskloom.schemas import MESSAGE, PAYMENT, REQUIRED_FIELDS
from tests.made_up import (
    SPECIAL_CHARS_TEXT,
    INFINITY,
    NAN,
    make_df,
    make_message,
    payment,
)

VALID_PAYLOAD = json.dumps(payment())

MALFORMED_PAYLOADS = [
    "{oops",
    " ",
    "null",
    "[]",
    "42",
    '"text"',
    "upstream timed out",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:-1] + ",}",
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("Shop", "raw\ttab"),
    VALID_PAYLOAD.replace('"Shop",', '"bad escape \\x,'),
    json.dumps(payment(amount=None)).replace('"Shop",', '"Shop\t,'),
    json.dumps(payment(amount="3")).replace('"Shop",', '"Shop\t,'),
    *(
        VALID_PAYLOAD.replace("100.0", literal)
        for literal in ("+INF", "-INF", "+Infinity")
    ),
    VALID_PAYLOAD.replace('"Shop"', "+INF"),
    f"[{VALID_PAYLOAD}]",
    f"{VALID_PAYLOAD} trailing",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    VALID_PAYLOAD + "]}",
    VALID_PAYLOAD + ',{"_seal":0}]}',
]

INVALID_FIELD_CASES = [
    ({}, list(REQUIRED_FIELDS)),
    ({"payment": payment()}, list(REQUIRED_FIELDS)),
    (payment(amount="3.5"), ["amount"]),
    (payment(amount=NAN, longitude=-INFINITY), ["amount", "longitude"]),
    (payment(amount=True, latitude=[1]), ["amount", "latitude"]),
    (payment(account_id=7, country=None), ["account_id", "country"]),
    (payment(timestamp_ms=1.0), ["timestamp_ms"]),
    (payment(timestamp_ms="1"), ["timestamp_ms"]),
    (payment(timestamp_ms=2**63), ["timestamp_ms"]),
    (VALID_PAYLOAD.replace('"amount"', '"Amount"'), ["amount"]),
]


def decode(spark, payloads):
    messages = [make_message(seq, payload) for seq, payload in enumerate(payloads)]
    return decode_messages(make_df(spark, messages, MESSAGE))


@pytest.mark.parametrize(
    "payloads, reason", [([None, ""], "empty"), (MALFORMED_PAYLOADS, "malformed")]
)
def test_rejects_empty_and_malformed_payloads(spark, payloads, reason):
    rejected_df = rejected(decode(spark, payloads)).select(
        "payload", "reason", "bad_fields"
    )
    assert rejected_df.collect() == [(payload, reason, []) for payload in payloads]


def test_rejects_missing_or_invalid_required_fields(spark):
    decoded_df = decode(spark, [payload for payload, _ in INVALID_FIELD_CASES])
    expected = [("bad_field", bad_fields) for _, bad_fields in INVALID_FIELD_CASES]
    assert decoded_df.select("reason", "bad_fields").collect() == expected
    assert accepted(decoded_df).isEmpty()


def test_preserves_values_regardless_of_json_formatting(spark):
    original = payment(
        amount=0.1 + 0.2, merchant_name=SPECIAL_CHARS_TEXT, card_id="123", country=""
    )
    original["city"] = '"-INF +Infinity'
    payloads = [
        json.dumps(original, indent=2, sort_keys=True),
        "\n " + json.dumps(original, ensure_ascii=False) + "\r\n",
        {**original, "extra": {"amount": NAN}, "_seal": "x"},
    ]
    rows = accepted(decode(spark, payloads)).select(*PAYMENT.names).collect()
    assert [row.asDict() for row in rows] == [original] * len(payloads)


def test_optional_fields_are_null_if_missing_or_of_the_wrong_type(spark):
    minimal = {name: payment(amount=3)[name] for name in REQUIRED_FIELDS}
    wrong_types = {
        **minimal,
        "card_id": 5,
        "city": {"a": 1},
        "currency": True,
        "is_fraud": "true",
    }
    rows = (
        accepted(decode(spark, [minimal, wrong_types])).select(*PAYMENT.names).collect()
    )
    assert [row.asDict() for row in rows] == [
        dict.fromkeys(PAYMENT.names) | minimal
    ] * 2
