"""Group misspellings in a corpus under more frequent words at edit distance 1.

A single edit leaves one half of a word intact. Each word is therefore searched twice in a bidirectional FM-index: once
matching the left half exactly and allowing one error in the right half, and once in reverse. A word only searches for
matches of equal or shorter length; pairs with a longer word are found by that word's searches.

The index is sharded, and each search is routed by its target length and exact-match half. Skewed routing keys are split
by halving the error window again, which bounds the shard size without losing or duplicating pairs. Shards return
per-word aggregates rather than individual pairs.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import concat_ranges
from sitecorpus.llm.fm_index import (
    LEFTWARDS,
    RIGHTWARDS,
    BidirectionalIndex,
    encode_delimited,
)
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join, spread, compute_task_count
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

register_module_by_value(__name__)

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

SHARD_LETTERS = 1 << 20
"""Target number of letters across all searches in a shard. A single routing key is limited to one eighth of this."""

_SEARCHES_PER_BATCH = 1 << 14
_SHARDS_PER_TASK = 8

# A search for ``word`` matches words of length ``wanted`` that share its first ``head`` and last ``tail`` letters.
_ROUTING_KEY = "xxhash64(wanted, head, tail, left(word, head), right(word, tail))"
_GAP = "(wanted - head - tail)"
_HALVES = f"""array(
    struct(head + int({_GAP} DIV 2) AS head, tail), struct(head, tail + int(({_GAP} + 1) DIV 2) AS tail))"""


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of the character class ``letters``, lowercasing ASCII only.

    Texts are never truncated. Null and empty texts produce no words, and input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(f"{letters}+"), 0
    )
    return spread(docs.select("doc_id", "text"), task_bytes=4 << 20).select(
        "doc_id", F.explode(tokens).alias("word")
    )


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    word_counts = words.groupBy("word").agg(F.expr("count(*) AS n"))
    # Referencing the count prevents predicate pushdown, so the length check runs once per distinct word.
    return word_counts.filter(f"IF(n >= {min_count}, length(word), -1) >= {min_length}")


def group_variants(vocabulary: DataFrame, ratio: float = 2) -> DataFrame:
    """Group the spelling variants in a DataFrame of ``word`` and its count ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours if they differ by
    one inserted, deleted or substituted code point; ``n_near`` is the neighbour count. The most frequent neighbour,
    with ties broken by ascending code point order, is the word's ``form`` if its count ``form_n`` is at least ``ratio``
    times ``n``. Otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has none.

    Words may be of any script and length. Counts of duplicate words are summed. Null or empty words and rows without
    a positive count are dropped, other columns are ignored, and empty input produces no rows.
    """
    if ratio <= 1:
        raise ValueError(
            f"The ratio must be above 1, or forms could lead in a circle: {ratio}"
        )
    with scratch_scope(vocabulary.sparkSession) as keep:
        counts = vocabulary.selectExpr(
            "IF(n > 0, make_valid_utf8(word), NULL) AS word", "bigint(n) AS n"
        )
        words = stage(
            counts.filter("word != ''").groupBy("word").agg(F.expr("sum(n) AS n"))
        )
        with_forms = stage(
            words.join(_find_neighbours(words), "word", "left")
            .withColumn("best", F.expr(f"IF(-best.rarity >= {ratio} * n, best, NULL)"))
            .selectExpr(
                "word",
                "best.other AS form",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "-best.rarity AS form_n",
            )
        )
        with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
        return keep(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def route_searches(words: DataFrame) -> tuple[DataFrame, int]:
    """Return the searches for staged ``words``, each with a ``route`` partition key, and their total letter count."""
    split_searches = (
        words.selectExpr(
            "word",
            "n",
            "explode(array(length(word), length(word) - 1)) AS wanted",
            "0 head",
            "0 tail",
        )
        .filter("wanted > 0")
        .selectExpr("word", "n", "wanted", f"posexplode({_HALVES}) AS (side, part)")
        .selectExpr("word", "n", "wanted", "side = 0 AS rightwards", "part.*")
        .filter(f"{_GAP} > 0")
    )
    while True:
        searches = split_searches.withColumn("route", F.expr(_ROUTING_KEY))
        route_stats = searches.groupBy("route").agg(
            F.expr("sum(wanted) AS letters"), F.expr(f"max({_GAP}) AS gap")
        )
        route_stats, totals = stage_with_totals(
            route_stats.selectExpr(
                "route",
                "letters",
                f"gap > 1 AND letters > {SHARD_LETTERS // 8} AS crowded",
            ),
            letters="coalesce(sum(letters), 0)",
            crowded="count_if(crowded)",
        )
        if not totals["crowded"]:
            return searches, totals["letters"]
        with_skew_flag = lookup_join(
            searches,
            stage(route_stats.filter("crowded")),
            ["route"],
            "left",
            split_by="word",
        )
        split_sql = (
            f"inline(IF(crowded AND {_GAP} > 1, {_HALVES}, array(struct(head, tail))))"
        )
        split_searches = stage(
            with_skew_flag.selectExpr("word", "n", "wanted", "rightwards", split_sql)
        )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and the ``best`` neighbour for each ``word`` that has at least one."""
    searches, total_letters = route_searches(words)
    num_tasks = compute_task_count(
        words.sparkSession, total_letters, _SHARDS_PER_TASK * SHARD_LETTERS
    )
    num_shards = max(_SHARDS_PER_TASK * num_tasks, total_letters // SHARD_LETTERS)
    return (
        searches.selectExpr("* EXCEPT (route)", f"pmod(route, {num_shards}) AS shard")
        .repartition(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            _search_shard, "word string, n_near long, rarity long, other string"
        )
        .groupBy("word")
        .agg(
            F.expr("sum(n_near) AS n_near"),
            F.expr("min(struct(rarity, other)) AS best"),
        )
    )


def _search_shard(searches: pa.Table) -> pa.Table:
    """Run one shard's searches and return the neighbour count and most frequent neighbour of each matched word."""
    words = pc.unique(searches["word"]).sort()
    word_ids = pc.index_in(searches["word"], words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = searches["n"].to_numpy()
    ids_by_rank = np.argsort(-counts, kind="stable")
    ranks = np.argsort(ids_by_rank)
    n_near = np.zeros_like(counts)
    best_ranks = np.full_like(counts, len(words))
    for ids, neighbour_ids in _find_near_pairs(searches, words, word_ids):
        np.add.at(n_near, ids, 1)
        np.minimum.at(best_ranks, ids, ranks[neighbour_ids])
    ids = np.flatnonzero(n_near)
    neighbour_ids = ids_by_rank[best_ranks[ids]]
    columns = {
        "word": words.take(ids),
        "n_near": n_near[ids],
        "rarity": -counts[neighbour_ids],
        "other": words.take(neighbour_ids),
    }
    return pa.table(columns)


def _find_near_pairs(
    searches: pa.Table, words: pa.Array, word_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index the words with same-length searches, run all searches and yield batches of matching word ID pairs."""
    text, offsets = encode_delimited(words)
    starts = offsets[word_ids]
    ends = offsets[word_ids + 1]
    target_len, head, tail, rightwards = (
        searches[name].to_numpy() for name in ("wanted", "head", "tail", "rightwards")
    )
    is_deletion = target_len < ends - starts - 1
    if is_deletion.all():
        return
    indexed_ids = np.unique(word_ids[~is_deletion])
    has_candidates = np.isin(target_len, target_len[~is_deletion])
    index = BidirectionalIndex(
        text[concat_ranges(offsets[indexed_ids], np.diff(offsets)[indexed_ids])],
        int(text.max()) + 1,
    )
    # An error window ends where the target word's exact-match suffix starts. The last window includes the extra letter.
    windows = np.stack(
        [starts + head + 1, np.where(tail > 0, starts + target_len - tail, ends - 1)]
    )
    for direction, anchors, selected in (
        (RIGHTWARDS, starts, rightwards),
        (LEFTWARDS, ends, ~rightwards),
    ):
        selected = np.flatnonzero(selected & has_candidates)
        for batch in np.array_split(selected, 1 + len(selected) // _SEARCHES_PER_BATCH):
            for search_idx, hit_idx in index.one_error_matches(
                text, anchors[batch], windows[:, batch], is_deletion[batch], direction
            ):
                ids = word_ids[batch[search_idx]]
                neighbour_ids = indexed_ids[hit_idx]
                is_shorter = is_deletion[batch[search_idx]]
                yield ids, neighbour_ids
                yield neighbour_ids[is_shorter], ids[is_shorter]


def _resolve_roots(described: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words with a form. Pointer jumping doubles the path length per iteration."""
    links = described.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined, totals = stage_with_totals(
            lookup_join(
                links, links.toDF("root", "further"), ["root"], "left", split_by="word"
            ),
            moved="count(further)",
        )
        if not totals["moved"]:
            return links
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
