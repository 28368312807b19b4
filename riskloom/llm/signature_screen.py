"""First stage of the Jaccard join: find documents that share enough signatures to be match candidates.

A corpus has about one signature for every two words, too many to shuffle as rows. They are batched into
*packs*: single rows holding the values of a hash range and their document ids. Signatures are truncated
to 32 bits within their range; a collision can only cause a false positive.

A count entry (``is_tally``) holds how many signatures a document shares or, if negative, must share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import iter_chunks, stored
from riskloom.llm.partenum import Signatures, shingle_sets
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets, to_list_array, mix64
from riskloom.workspace import Store, discard

# Bytes of input text per signature range and per document range. This bounds the size of every group.
_BYTES_PER_SIGNATURE_RANGE = 4 << 20
_BYTES_PER_DOCUMENT_RANGE = 16 << 20
_CHUNKS_PER_PACK = 8

_PACK_SCHEMA = "range long, is_tally boolean, numbers binary, docs binary"
_NUMBER, _DOC = np.dtype("<i4"), np.dtype("<i8")


class ScreeningResult(NamedTuple):
    """The candidate ``doc`` ids, and all input rows with their text replaced by its shingle set ``size``."""

    passed: DataFrame
    sizes: DataFrame


def screen_candidates(
    texts: DataFrame, threshold: Fraction, width: int, store: Store = stored
) -> ScreeningResult:
    """Find candidate documents, shingling each ``text`` once. Documents sharing an id pass if any of them does."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def count_shared(packs: pa.Table) -> pa.Table:
        return pa.table(
            _count_shared_signatures(packs, text_bytes // _BYTES_PER_DOCUMENT_RANGE + 1)
        )

    emit_packs = partial(
        _emit_signature_packs,
        threshold,
        width,
        text_bytes // _BYTES_PER_SIGNATURE_RANGE + 1,
    )
    key_schema = texts.drop("text").schema.toNullable()
    schema = f"{_PACK_SCHEMA}, sizes array<struct<{key_schema.toDDL()}, size long>>"
    # Where a signature is counted depends on a task's row order, so output from different attempts must never be mixed.
    packs_and_sizes = stored(
        texts.select("text", *key_schema.names).mapInArrow(emit_packs, schema)
    )
    packs = packs_and_sizes.where(F.col("range").isNotNull()).drop("sizes")
    counts = packs.groupBy("range").applyInArrow(count_shared, _PACK_SCHEMA)
    candidates = store(
        counts.groupBy("range").applyInArrow(_select_candidates, "doc long")
    )
    sizes = store(packs_and_sizes.select(F.inline("sizes")))
    discard(packs_and_sizes)
    return ScreeningResult(candidates, sizes)


def _emit_signature_packs(
    threshold: Fraction, width: int, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packs, plus rows with a null range that hold the ``sizes`` of the same documents.

    A signature that repeats within a task is counted locally and emitted once to avoid skewing its range.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> tuple:
        sets = shingle_sets(chunk["text"], width)
        docs = chunk["doc"].to_numpy()
        signatures = Signatures(sets, threshold)
        selected, required_counts = signatures.heaviest()
        sizes = (
            chunk.drop_columns("text")
            .append_column("size", pa.array(sets.sizes))
            .to_struct_array()
        )
        return (
            signatures.hashes[selected],
            docs[signatures.owners[selected]],
            required_counts,
            docs,
            sizes,
        )

    def append_null_sizes(packs: pa.RecordBatch) -> pa.RecordBatch:
        return packs.append_column("sizes", pa.nulls(len(packs), sizes.type))

    chunk_signatures = map(compute_signatures, iter_chunks(batches))
    while parts := list(islice(chunk_signatures, _CHUNKS_PER_PACK)):
        hashes, signature_docs, required_counts, docs = map(
            np.concatenate, islice(zip(*parts), 4)
        )
        sizes = to_list_array(
            pa.concat_arrays([part[-1] for part in parts]), np.array([0, len(docs)])
        )
        is_shared, is_repeat = _find_duplicates(hashes)
        requirement_packs = _pack_counts(
            *np.unique([docs, -required_counts], axis=1), n_ranges
        )
        null_pack = {
            field.name: pa.nulls(1, field.type) for field in requirement_packs.schema
        }
        yield pa.record_batch({**null_pack, "sizes": sizes})
        yield append_null_sizes(requirement_packs)
        yield append_null_sizes(
            _pack_counts(
                *np.unique(signature_docs[is_shared], return_counts=True), n_ranges
            )
        )
        hashes = hashes[~is_repeat]
        signature_docs = signature_docs[~is_repeat]
        yield append_null_sizes(
            _pack((hashes >> 32) % n_ranges, hashes, signature_docs, is_tally=False)
        )


def _count_shared_signatures(packs: pa.Table, n_ranges: int) -> pa.RecordBatch:
    """Count each document's shared signatures within a range, and pass existing count entries through."""
    is_tally, numbers, docs = _unpack(packs)
    matched_docs, counts = np.unique(
        docs[~is_tally][_find_duplicates(numbers[~is_tally])[0]], return_counts=True
    )
    return _pack_counts(
        np.append(docs[is_tally], matched_docs),
        np.append(numbers[is_tally], counts),
        n_ranges,
    )


def _select_candidates(packs: pa.Table) -> pa.Table:
    _, numbers, entry_docs = _unpack(packs)
    docs, doc_indices = np.unique(entry_docs, return_inverse=True)
    shared_counts = np.bincount(doc_indices, np.maximum(numbers, 0))
    is_requirement = numbers < 0
    is_met = shared_counts[doc_indices[is_requirement]] >= -numbers[is_requirement]
    return pa.table({"doc": np.unique(docs[doc_indices[is_requirement][is_met]])})


def _pack(
    range_ids: np.ndarray, numbers: np.ndarray, docs: np.ndarray, is_tally: bool
) -> pa.RecordBatch:
    # A stable sort preserves document order within each range, which compresses well.
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    unique_ranges, sizes = np.unique(range_ids, return_counts=True)
    numbers, docs = (
        RaggedArray(
            values[order].view(np.uint8), sizes_to_offsets(sizes) * values.itemsize
        )
        .to_binaries()
        .cast(pa.binary())
        for values in (numbers.astype(_NUMBER), docs.astype(_DOC))
    )
    tally_flags = np.full(len(unique_ranges), is_tally)
    return pa.record_batch(
        {
            "range": unique_ranges,
            "is_tally": tally_flags,
            "numbers": numbers,
            "docs": docs,
        }
    )


def _unpack(packs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``is_tally`` flag, value and document id of every entry in the packs."""
    numbers, docs = (
        RaggedArray.of_bytes(packs[name].combine_chunks())
        for name in ("numbers", "docs")
    )
    is_tally = np.repeat(
        packs["is_tally"].to_numpy(), numbers.sizes // _NUMBER.itemsize
    )
    return is_tally, numbers.data.view(_NUMBER), docs.data.view(_DOC)


def _pack_counts(
    docs: np.ndarray, numbers: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    return _pack(
        mix64(docs.view(np.uint64)).view(np.int64) % n_ranges,
        numbers,
        docs,
        is_tally=True,
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order, (is_shared, is_repeat) = np.argsort(values), np.zeros((2, len(values)), bool)
    dup_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_shared[order[dup_indices]] = is_shared[order[dup_indices + 1]] = is_repeat[
        order[dup_indices + 1]
    ] = True
    return is_shared, is_repeat
