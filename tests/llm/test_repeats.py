import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecorpus.llm import queries, repeats
from sitecorpus.llm.inputs import read
from sitecorpus.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    make_documents,
    apply_random_edits,
    random_text,
)


def brute_force(texts: dict, length: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        result[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return result


def found(df) -> dict:
    return {
        doc_id: (row.n_bytes, [list(span) for span in row.spans], row.kept)
        for doc_id, row in by_id(df).items()
    }


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"abab", b"\xff" * 9, b"ab" * 9]), min_size=1
    ),
    st.integers(1, 300),
)
@settings(deadline=None)
def test_sorts_suffixes_to_requested_depth(parts, depth):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [data[start : start + depth] for start in suffix_array] == sorted(
        data[i : i + depth] for i in range(len(data))
    )


def test_sorts_suffixes_of_text_too_long_for_packed_keys():
    data = random.Random(0).randbytes(1 << 20) * 2 + b"end"
    sampled_offsets = sort_suffixes(np.frombuffer(data, np.uint8), 12)[::997].tolist()
    prefixes = [data[start : start + 12] for start in sampled_offsets]
    assert prefixes == sorted(prefixes)


def test_edge_case_documents(spark):
    passage = random_text(1, 80)
    other_passage = random_text(2, 60)
    min_length_text = "".join(random.Random(3).choices("abcdefgh", k=100))
    texts = {
        5: f"{random_text(4, 30)} {passage}",
        -3: passage,
        6: apply_random_edits(passage, 5, 2),
        7: f"{other_passage} and again {other_passage}",
        8: None,
        9: "",
        10: "é" * 200_000,
        11: "ha " * 500,
        12: "\0" * 101,
        13: min_length_text,
        14: min_length_text[:99],
        15: f"å{min_length_text}",
        16: f"¥{min_length_text}{min_length_text}",
        17: passage[:60],
        18: passage[60:120],
        1 << 60: f"{random_text(6, 40_000)} {passage}",
    }
    docs = make_documents(spark, texts, "bytes", "edges", "spans", "anchor")
    assert found(repeats.remove_repeats(docs)) == brute_force(texts, 100)


@pytest.mark.parametrize("length", [2, 13, 40])
def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 600)
    monkeypatch.setattr(repeats, "PIECE_WINDOWS", 70)
    rng = random.Random(length)
    parts = ["a", "b", "ab" * 20, "the line that every single page has", "é", "\0"]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(25)))
        for doc_id in range(120)
    }
    assert found(
        repeats.remove_repeats(make_documents(spark, texts), length)
    ) == brute_force(texts, length)


def test_empty_input(spark):
    assert (
        repeats.remove_repeats(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_repeated_passages_query_on_sample_data(spark, sample):
    texts = dict(
        read(spark, sample.folder, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force(texts, 100).items()
    }
    assert by_id(queries.repeated_passages(spark, sample.folder)) == expected
