"""All names, numbers and credentials in this file are synthetic test data."""

import random

from riskloom.llm.personal_data import find_personal_data, redact_personal_data
from riskloom.llm.queries import BASE_PII_KINDS
from tests.llm import brute_force
from tests.llm.made_up import check_and_collect, documents, sort_rows, generate_text

TEXT_FRAGMENTS = [*"@@..+- (_aZ1İ😀٣\n", "255", "256", "0007", "1.2", "a.b"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010-0199"]

CONTEXTUAL_PII_CASES = [
    ("spelled_email", "write to ", "jo.doe [at] example [dot] org", " today"),
    ("ipv6", "from ", "2001:db8::8a2e:370:7334", ", twice"),
    ("local_phone", "Tel.: ", "(555) 010-0199", "."),
    ("url", "(see ", "https://jo:pw@intranet/x", ")"),
    ("url", "", "HTTP://example.org/reset?token=abc123", "."),
    ("address", "lives at ", "221B Made Up Street", ", Town"),
    ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " please"),
    ("ssn", "Social Security number is ", "123-45-6789", ""),
    ("account", "İ account no. ", "00123456789", "."),
    ("secret", 'ACCESS_TOKEN = "', "0123456789abcdef", '" next'),
]

NON_PII_TEXTS = [
    "Meet @ 12:30:45 on the high street, take this into account 3 times, see https://example.org/a?b=c.",
    "std::vector and x[1::2], version 1.2.3, the token: word, hotel 5550100199, 999.1.1.1",
    "IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456, card 4111 1111 1111 1112, 12 Broad Streets",
]


def test_base_pii_spans_match_brute_force(spark):
    rng = random.Random(14)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)
    ]
    texts += [
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 5000 + "1.2.3.4",
        "9" * 5000 + ".1.2.3",
    ]
    actual = check_and_collect(
        find_personal_data(documents(spark, list(enumerate(texts)))),
        "text",
        "pii_spans",
    )
    for text, spans in actual:
        assert [
            span for span in spans if span[0] in BASE_PII_KINDS
        ] == brute_force.find_base_personal_data(text)
    assert {span[0] for _, spans in actual for span in spans} >= set(BASE_PII_KINDS)


def test_detects_contextual_pii_without_false_positives(spark):
    expected = [
        (prefix + value + suffix, [(kind, len(prefix), len(prefix + value))])
        for kind, prefix, value, suffix in CONTEXTUAL_PII_CASES
    ]
    expected += [(text, []) for text in NON_PII_TEXTS]
    docs = documents(spark, [(1, text) for text, _ in expected])
    assert check_and_collect(
        find_personal_data(docs), "text", "pii_spans"
    ) == sort_rows(expected)


def test_redaction_handles_edge_cases(spark):
    filler = generate_text(random.Random(15), 100_000)
    pathological_text = " ".join(
        fragment * 50_000 for fragment in ("a", "1", "@", ":", "+1", "http://", "token")
    )
    cases = [
        (1, "Mail jo@10.0.0.1 or +1 555 010 0199.", "Mail [EMAIL] or [PHONE]."),
        (1, "Mail jo@10.0.0.1 or +1 555 010 0199.", "Mail [EMAIL] or [PHONE]."),
        (2, f"{filler} jo@example.org", f"{filler} [EMAIL]"),
        (3, pathological_text, pathological_text),
        (None, None, ""),
        (4, "", ""),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    assert check_and_collect(
        redact_personal_data(docs), "doc_id", "text", "redacted"
    ) == sort_rows(cases)
    assert redact_personal_data(docs.limit(0)).collect() == []
