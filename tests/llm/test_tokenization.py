import random
from functools import cache
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.byte_pairs import read_tokenizer, pre_tokenize
from riskloom.llm.lexicon import Lexicon
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tables import tokenizer_path
from riskloom.llm.tokenization import Tokenizer
from tests.llm.made_up import check_and_collect, documents, sort_rows, generate_text

TEXT_FRAGMENTS = [*" \n\t\x1c\xa0'stdmé1²!😀<", "  ", "ll", "re", "ve", "the", "'S"]
TEXT_FRAGMENTS += ["<|endoftext|>", "|>", "a" * 30]


@cache
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(tokenizer_path()))


@cache
def rules():
    return read_tokenizer(tokenizer_path())


def expected_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_pre_tokenization_and_bpe_merges_match_reference_tokenizer(texts):
    vocabulary, special_tokens = rules()
    words, offsets = pre_tokenize(pa.array(texts, pa.string()), special_tokens)
    merged = vocabulary.merge(RaggedArray.of_bytes(words))
    ids = [
        [special_tokens[word]] if word in special_tokens else merged.row(row).tolist()
        for row, word in enumerate(words.to_pylist())
    ]
    assert [sum(ids[start:end], []) for start, end in pairwise(offsets)] == list(
        map(expected_ids, texts)
    )


def test_character_classes_match_reference_tokenizer():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"a{character}1{character}!" for character in map(chr, code_points))
    words, _ = pre_tokenize(pa.array([text]), [])
    spans = [span for _, span in library().pre_tokenizer.pre_tokenize_str(text)]
    assert words.to_pylist() == [text[start:end].encode() for start, end in spans]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    ),
    st.lists(st.text("abc", max_size=6).map(str.encode)),
)
def test_lexicon_has_exact_lookups_and_minimal_state_count(entries, extra_words):
    lexicon = Lexicon.compile(entries)
    words = [*entries, *extra_words]
    is_known, ids = lexicon.look_up(RaggedArray.of_bytes(pa.array(words, pa.binary())))
    assert is_known.tolist() == [word in entries for word in words]
    assert [tuple(ids.row(row)) for row in range(len(words))] == [
        entries.get(word, ()) for word in words
    ]

    state_signatures = {frozenset()}
    for prefix in {word[:size] for word in entries for size in range(len(word) + 1)}:
        suffix_outputs = {
            word[len(prefix) :]: output
            for word, output in entries.items()
            if word.startswith(prefix)
        }
        common_prefix_len = len(commonprefix(list(suffix_outputs.values())))
        state_signatures.add(
            frozenset(
                (suffix, output[common_prefix_len:])
                for suffix, output in suffix_outputs.items()
            )
        )
    assert lexicon.n_states == len(state_signatures)


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encoding_matches_reference_tokenizer_and_round_trips(spark, lexicon_words):
    rng = random.Random(7)
    texts = [generate_text(rng, 200, lang) for lang in ("en", "de", "fr", "ru")]
    texts += [
        generate_text(rng, 50_000),
        generate_text(rng, 5000).replace(" ", ""),
        "a<|endoftext|> b's  \n",
        None,
        "",
        " ",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = documents(spark, rows)
    tokenizer = Tokenizer.compile(docs, tokenizer_path(), lexicon_words)
    result = check_and_collect(
        tokenizer.decode(tokenizer.encode(docs)), "doc_id", "token_ids", "decoded"
    )
    assert result == sort_rows(
        (doc_id, expected_ids(text), text or "") for doc_id, text in rows
    )


def test_decodes_arbitrary_ids_and_encodes_empty_input(spark):
    empty_df = documents(spark, [])
    rng = random.Random(8)
    tokenizer = Tokenizer.compile(empty_df, tokenizer_path())
    assert tokenizer.encode(empty_df).collect() == []
    # Use random byte tokens to produce invalid UTF-8.
    id_sequences = [[rng.randrange(256) for _ in range(40)] for _ in range(20)] + [
        [50256, 60000, 13]
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 13]]],
        "token_ids array<long>",
    )
    expected = [
        library().decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "."]
    assert [row.decoded for row in tokenizer.decode(tokens_df).collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(tokenizer_path().with_name("word_bpe_49k.json"))
