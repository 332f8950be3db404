"""All words in these tests are synthetic."""

import random
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from sitecorpus.llm import spelling
from sitecorpus.llm.fm_index import (
    LEFTWARDS,
    RIGHTWARDS,
    BidirectionalIndex,
    encode_delimited,
)
from sitecorpus.llm.spelling import (
    count_words,
    group_variants,
    route_searches,
    extract_words,
)
from sitecorpus.runtime.staging import stage
from tests.llm.support import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import assert_same_rows

VOCABULARY_SCHEMA = "word string, n bigint"


def brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = defaultdict(set)
    substitution_groups = defaultdict(list)
    for word in counts:
        for prefix, suffix in ((word[:i], word[i + 1 :]) for i in range(len(word))):
            substitution_groups[prefix, suffix].append(word)
            if prefix + suffix in counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)
    for word, other in (
        pair
        for words in substitution_groups.values()
        for pair in permutations(words, 2)
    ):
        neighbors[word].add(other)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def test_intervals_match_suffix_ranks_when_extended_in_either_direction():
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(150)}
    )
    cyclic_text = encode_delimited(pa.array(words))[0][:-1]
    index = BidirectionalIndex(cyclic_text, 5)
    symbols = cyclic_text.tolist()

    def rank_and_count(text, pattern):
        prefixes = [(text + text)[pos : pos + len(pattern)] for pos in range(len(text))]
        return sum(prefix < pattern for prefix in prefixes), prefixes.count(pattern)

    for _ in range(20):
        intervals = index.everything(1)
        left = rng.randrange(8, len(cyclic_text) - 8)
        right = left
        for direction in rng.choices([LEFTWARDS, RIGHTWARDS], k=7):
            left, right, pos = (
                (left - 1, right, left - 1)
                if direction == LEFTWARDS
                else (left, right + 1, right)
            )
            intervals, pattern = (
                index.extend(intervals, np.array([cyclic_text[pos]]), direction),
                symbols[left:right],
            )
            assert tuple(intervals[:, 0]) == (
                rank_and_count(symbols, pattern)[0],
                *rank_and_count(symbols[::-1], pattern[::-1]),
            )


@pytest.mark.parametrize("shard_letters", [spelling.SHARD_LETTERS, 800])
def test_dense_vocabulary_matches_brute_force(spark, monkeypatch, shard_letters):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", shard_letters)
    rng = random.Random(shard_letters)
    words = (
        "".join(rng.choices("aab\uffff😀", k=rng.randint(1, 9))) for _ in range(5000)
    )
    counts = {word: 2 ** rng.randrange(12) for word in words}
    assert_same_rows(
        group_variants(spark.createDataFrame(list(counts.items()), VOCABULARY_SCHEMA)),
        brute_force(counts),
    )


def test_skewed_prefix_is_split_across_routes(spark, monkeypatch, nothing_is_small):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", 16_000)
    counts = {
        "prefix" + "".join(suffix): 3 + i % 50
        for i, suffix in enumerate(product("abcd", repeat=6))
    }
    words = stage(spark.createDataFrame(list(counts.items()), VOCABULARY_SCHEMA))
    loads = [
        load
        for _, load in route_searches(words)[0].groupBy("route").sum("wanted").collect()
    ]
    assert max(loads) <= 2000 and sum(loads) < 8 * 12 * len(counts)
    assert_same_rows(group_variants(words), brute_force(counts))


def test_group_variants_handles_edge_cases_and_long_correction_chains(spark):
    counts = {"x" * length: 3**length for length in range(1, 30)} | {
        "ab" * 900: 9,
        "ab" * 450 + "b" + "ab" * 449: 3,
    }
    counts |= {"tiea": 8, "tieb": 8, "tiec": 4, "y" * 9000: 5}
    rows = [
        *counts.items(),
        ("twice", 2),
        ("twice", 2),
        (None, 5),
        ("", 5),
        ("tied", None),
        ("tief", 0),
    ]
    grouped = group_variants(
        with_conflicting_columns(
            spark.createDataFrame(rows, VOCABULARY_SCHEMA),
            "form",
            "root",
            "head",
            "best",
        )
    )
    assert_same_rows(grouped, brute_force(counts | {"twice": 4}))


def test_word_counts_handle_edge_case_documents(spark):
    rows = [
        (1, "Ärlig ÄRLIG ärlig×2"),
        (None, "Ärlig, kort kort kort"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "ha " * 300_000 + "sista")] * 3
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "word", "n"
    )
    assert_same_rows(count_words(extract_words(docs)), [("Ärlig", 3), ("sista", 3)])
    assert group_variants(count_words(extract_words(docs.limit(0)))).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_variants(count_words(extract_words(docs)), ratio=1)
