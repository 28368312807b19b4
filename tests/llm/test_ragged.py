import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.frames import iter_chunks
from riskloom.llm.ragged import RaggedArray, covered, hash_runs


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \0é", max_size=40)), st.integers(0, 2))
def test_runs_and_hashes_match_str_split(texts, offset):
    rows = RaggedArray.of_bytes(pa.array(texts, pa.string())[offset:])
    hashes = hash_runs(rows.data, rows.runs(rows.data != ord(" ")))
    words_by_row = [
        [word for word in (text or "").split(" ") if word] for text in texts[offset:]
    ]
    assert hashes.sizes.tolist() == [len(words) for words in words_by_row]
    words = [word for row in words_by_row for word in row]
    assert len(set(words)) == len(set(hashes.data)) == len(set(zip(words, hashes.data)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10))))
def test_covered_marks_the_union_of_ranges(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + size for start, size in spans) for pos in range(30)
    ]
    assert covered(30, starts, starts + sizes).tolist() == expected


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * 300, None, "", "y" * 5000, *["z" * 200] * 20]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks([pa.array(texts), pa.array([], pa.string())], 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 1000 for chunk in chunks)
