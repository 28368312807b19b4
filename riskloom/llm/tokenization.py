"""Byte-level BPE encoding and decoding with a precomputed lexicon of frequent words.

Spark counts the words in the corpus, and the most frequent ones are compiled with their token ids into
a minimal transducer. This is written to a single file that each executor fetches once and its workers
memory-map. Other words fall back to exact BPE merging, so token ids never depend on the lexicon.
"""

from __future__ import annotations

import uuid
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import (
    MAX_SHORT_WORD_LENGTH,
    Vocabulary,
    read_tokenizer,
    pre_tokenize,
)
from riskloom.llm.frames import (
    map_column_chunks,
    map_row_chunks,
    stored,
    sanitize_text,
    with_struct_fields,
)
from riskloom.llm.lexicon import Lexicon
from riskloom.llm.ragged import RaggedArray, to_list_array, to_struct_array
from riskloom.sources.files import SharedPath
from riskloom.workspace import discard, scratch_folder

LEXICON_WORDS = 100_000

# Each distinct word is looked up or merged once per chunk. A worker's memory usage is
# about 50 times the chunk size.
_CHUNK_BYTES = 768 << 10


class Tokenizer(NamedTuple):
    """A compiled tokenizer, holding its file name on the executors and its special tokens."""

    file: str
    specials: dict[bytes, int]

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        path: str | Path,
        lexicon_words: int = LEXICON_WORDS,
        text: str = "text",
    ) -> Tokenizer:
        """Compile the tokenizer in the local JSON file ``path`` with a lexicon built from ``docs``.

        Words are counted over all rows. The lexicon holds the top ``lexicon_words`` words that occur more
        than once and have at most ``MAX_SHORT_WORD_LENGTH`` bytes, with ties broken in ascending word order.
        Empty input contributes no words.
        """
        vocabulary, special_tokens = read_tokenizer(path)
        words = _find_frequent_words(
            docs.select(sanitize_text(text)), special_tokens, lexicon_words
        )
        ids = to_list_array(*vocabulary.merge(RaggedArray.of_bytes(words))).to_pylist()
        entries = dict(zip(words.to_pylist(), map(tuple, ids)))
        lexicon = Lexicon.compile(
            entries | {token: (token_id,) for token, token_id in special_tokens.items()}
        )
        return cls(
            _distribute_arrays(
                docs.sparkSession, vocabulary._asdict() | lexicon._asdict()
            ),
            special_tokens,
        )

    def encode(
        self, docs: DataFrame, text: str = "text", ids: str = "token_ids"
    ) -> DataFrame:
        """Encode each text into the ``ids`` column, without adding tokens or truncating.

        Null and empty texts give an empty list. Special tokens in the text are encoded as their own ids.
        Rows are encoded independently with no shuffle, so duplicate rows get the same ids and empty input
        gives empty output. Existing columns are preserved unless they share the output column's name.
        """
        encode = partial(_encode, self.file, self.specials)
        return docs.withColumn(
            ids,
            map_column_chunks(encode, sanitize_text(text), "array<int>", _CHUNK_BYTES),
        )

    def decode(
        self, rows: DataFrame, ids: str = "token_ids", text: str = "decoded"
    ) -> DataFrame:
        """Decode each list of token ids into the ``text`` column, including special tokens.

        Null lists are treated as empty. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        decode = partial(_decode, self.file)
        return rows.withColumn(
            text, map_column_chunks(decode, F.col(ids).cast("array<int>"), "string")
        )

    def round_trip(
        self, docs: DataFrame, text: str = "text", decoded: str = "decoded"
    ) -> DataFrame:
        """Apply :meth:`encode` then :meth:`decode`, using one Python worker per task instead of two."""
        file_name, special_tokens = self

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(file_name, special_tokens, texts)
            return to_struct_array(
                token_ids=ids, **{decoded: pa.array(_decode(file_name, ids))}
            )

        schema = f"token_ids array<int>, `{decoded}` string"
        return with_struct_fields(
            docs,
            map_column_chunks(
                encode_and_decode, sanitize_text(text), schema, _CHUNK_BYTES
            ),
        )


def _find_frequent_words(
    texts: DataFrame, special_tokens: dict[bytes, int], max_words: int
) -> pa.Array:
    counts = map_row_chunks(
        partial(_count_words, special_tokens),
        texts,
        "word binary, uses long",
        _CHUNK_BYTES,
    )
    totals = stored(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")).where(F.col("uses") > 1)
    )
    # Without a frequency cutoff from the histogram, every partition would send its own top words to one task.
    histogram = (
        totals.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(max_words)
        .toArrow()
    )
    cutoffs = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= max_words
    ]
    frequent = totals.where(F.col("uses") >= int(cutoffs.max(initial=0)))
    words = (
        frequent.orderBy(F.desc("uses"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    discard(totals)
    return words


def _load_memory_mapped(
    file_name: str, component_cls: type[Vocabulary | Lexicon]
) -> Vocabulary | Lexicon:
    arrays = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)
    return component_cls(
        *(arrays[name].values.to_numpy() for name in component_cls._fields)
    )


def _encode(
    file_name: str, special_tokens: dict[bytes, int], texts: pa.Array
) -> pa.Array:
    words, bounds = pre_tokenize(texts, special_tokens)
    encoded = words.dictionary_encode()
    unique_words = RaggedArray.of_bytes(encoded.dictionary)
    in_lexicon, cached = _load_memory_mapped(file_name, Lexicon).look_up(unique_words)
    merged = _load_memory_mapped(file_name, Vocabulary).merge(
        unique_words.take(np.flatnonzero(~in_lexicon))
    )
    indices = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    ids = pa.concat_arrays([to_list_array(*cached), to_list_array(*merged)]).take(
        indices[encoded.indices.to_numpy()]
    )
    return to_list_array(ids.values, ids.offsets.to_numpy()[bounds])


def _decode(file_name: str, rows: pa.Array) -> list[str]:
    vocabulary = _load_memory_mapped(file_name, Vocabulary)
    tokens = RaggedArray(vocabulary.token_bytes, vocabulary.token_bounds).to_binaries()
    ids = RaggedArray.of_lists(rows, null=-1)
    ids = ids.where((ids.data >= 0) & (ids.data < len(tokens)))
    token_bytes = RaggedArray.of_bytes(tokens.take(ids.data))
    texts = RaggedArray(token_bytes.data, token_bytes.bounds[ids.bounds]).to_binaries()
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _count_words(special_tokens: dict[bytes, int], docs: pa.RecordBatch) -> dict:
    counts = pre_tokenize(docs.column(0), special_tokens)[0].value_counts()
    short_words = counts.filter(
        pc.less_equal(pc.binary_length(counts.field("values")), MAX_SHORT_WORD_LENGTH)
    )
    return {"word": short_words.field("values"), "uses": short_words.field("counts")}


def _distribute_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Distribute the arrays to all current and future executors as an Arrow file and return its name."""
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = SharedPath(spark, scratch_folder(spark, "lexicon")) / name
    path.write_bytes(sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(path.uri())
    return name
