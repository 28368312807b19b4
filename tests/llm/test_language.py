import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.language import (
    BUCKETS,
    MAX_BITS,
    LanguageModel,
    _hash_ngrams,
    codewords,
)
from tests.llm.made_up import (
    SYLLABLES,
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(9)
    labels = ["en"] * 200 + list(SYLLABLES) * 20
    rows = [
        (doc_id, generate_text(rng, rng.randint(5, 80), lang), lang)
        for doc_id, lang in enumerate(labels)
    ]
    edge_cases = [
        rows[0],
        (None, "the thing", None),
        (900, None, "xx"),
        (901, "123", "yy"),
    ]
    return LanguageModel.train(
        documents(spark, rows + edge_cases), sample_per_language=30
    )


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_over_half_their_bits(count):
    codebook = codewords(count)
    assert (codebook @ codebook.T)[~np.eye(count, dtype=bool)].max() < 0
    assert (np.abs(codebook.sum(axis=0)) < count).all()


def test_decoding_corrects_any_single_bit_error(model):
    for lang_index, codeword in enumerate(model.codewords):
        flipped = 4 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(flipped).argmax(axis=1) == lang_index).all()


def test_identifies_unseen_texts_regardless_of_input_label(spark, model):
    rng = random.Random(10)
    labels = list(SYLLABLES) * 25
    texts = [generate_text(rng, 12, lang).upper() for lang in labels[:-1]] + [
        generate_text(rng, 100_000, labels[-1])
    ]
    predictions = model.identify(
        documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert check_and_collect(predictions, "doc_id", "lang_pred") == sort_rows(
        enumerate(labels)
    )
    assert predictions.where("ambiguous OR score NOT BETWEEN 0.5 AND 1").isEmpty()


def test_handles_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ²"),
        (4, "日本語のテキスト"),
        *[(None, "the thing")] * 2,
    ]
    docs = documents(spark, rows).withColumn("ambiguous", F.lit("mine"))
    *undetermined, unseen_lang, english, duplicate = check_and_collect(
        model.identify(docs), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert undetermined == [(doc_id, "und", 0, True) for doc_id in (1, 2, 3)]
    assert unseen_lang[1] in SYLLABLES and unseen_lang[3]
    assert english == duplicate and english[1] == "en"
    assert (
        check_and_collect(model.keep_identified(docs), "doc_id", "ambiguous")
        == [(None, "mine")] * 2
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark, model):
    tied_model = model._replace(loss_weights=np.zeros_like(model.loss_weights))
    predictions = tied_model.identify(documents(spark, [(1, "the thing")]))
    assert check_and_collect(predictions, "lang_pred", "score", "ambiguous") == [
        ("de", 0.25, True)
    ]


def test_single_language_and_empty_models(spark):
    docs = documents(spark, [(1, "the thing", "en"), (2, "?", "en")])
    predictions = LanguageModel.train(docs).identify(docs)
    assert check_and_collect(predictions, "lang_pred", "score") == [
        ("en", 1),
        ("und", 0),
    ]
    empty_model = LanguageModel.train(docs.limit(0))
    assert (
        check_and_collect(empty_model.identify(docs), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert empty_model.keep_identified(docs).count() == 2


def test_supports_more_languages_than_codeword_bits(spark):
    rng = random.Random(30)
    alphabets = [
        [chr(0x4E00 + rng.randrange(3000)) for _ in range(6)] for _ in range(300)
    ]

    def generate_rows() -> list[tuple]:
        return [
            (i, "".join(rng.choices(letters, k=300)), str(i))
            for i, letters in enumerate(alphabets)
        ]

    large_model = LanguageModel.train(documents(spark, generate_rows()).coalesce(1))
    assert large_model.gram_weights.shape == (BUCKETS, MAX_BITS)
    assert (large_model.codewords @ large_model.codewords.T)[
        ~np.eye(300, dtype=bool)
    ].max() < MAX_BITS / 3
    assert (
        large_model.identify(documents(spark, generate_rows()))
        .where("lang_pred = lang")
        .count()
        == 300
    )


def test_scores_match_reference_loss_weighted_decoding(spark, model):
    [ngrams] = _hash_ngrams(pa.array(["the ung"]))
    logits = model.gram_weights[ngrams].sum(axis=0) / (len(ngrams) + 12)
    losses = [
        sum(
            weight * math.log1p(math.exp(-sign * logit))
            for weight, sign, logit in zip(weights, signs, logits)
        )
        for weights, signs in zip(model.loss_weights, model.codewords)
    ]
    odds = [math.exp(-2 * loss) for loss in losses]
    prediction = model.identify(documents(spark, [(1, "the ung")])).first()
    assert prediction.lang_pred == model.languages[losses.index(min(losses))]
    assert prediction.score == pytest.approx(max(odds) / sum(odds), rel=1e-4)
