"""Detect near-duplicate vectors using multi-pass sorted random projections (Charikar, 2002).

Each pass encodes every vector as the sign bits of random projections, sorts by that code, and compares each vector with
its successors: a minimum window, plus the entire run that shares its code prefix. The prefix is extended until the run
is short enough, so the window stays bounded for vectors that are only loosely aligned. The exception is a run of
identical codes, which indicates a dense cluster and is compared exhaustively at any length to preserve its links.

Comparisons run in tiles of bounded size. Each pair is attributed to the first pass in which it is a candidate, so passes
can be merged without materializing pairs: a tile returns only link counts and a spanning forest.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.forests import find_component_roots
from sitecorpus.llm.components import connected_components
from sitecorpus.llm.inputs import deduplicate_by_key
from sitecorpus.llm.ordering import with_global_position
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import broadcast_if_small, lookup_join
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

register_module_by_value(__name__)

TILE_VECTORS = 512

_CODE_BITS = 62
_PREFIX_STEP = 4
_PASSES_PER_JOB = 4
"""Limits peak disk usage, since each pass shuffles all vectors."""

_BLOCKING_KEY = ["label", "dimensions"]
_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class PassConfig:
    """Settings for ``count`` passes over ``window`` to ``max_window`` neighbours sharing at least ``prefix_bits``.

    A pair at angle ``a`` becomes a candidate with probability at least ``1 - (1 - (1 - a / pi) ** bits) ** count``,
    where ``bits`` is the prefix length its runs require. At a cosine similarity of 0.98, recall is 99.3% for 20 bits
    and 93% for 28, so a dense embedding space needs more passes or a larger ``max_window``.
    """

    count: int = 16
    window: int = 16
    prefix_bits: int = 20
    seed: int = 0
    max_window: int = 512


def find_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, passes: PassConfig = PassConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each vector.

    Two vectors are linked if they have the same ``label``, are a candidate pair in any pass, and have a double-precision
    cosine similarity of at least ``min_cosine``. Identical vectors are always candidates; vectors of different
    dimensions never are. A vector has no links if it is null, empty or zero, or has a null label or a null or
    non-finite element. Rows with a null ``vec_id`` are dropped, and duplicate ids keep the embedding that sorts first.
    Other columns are ignored. Empty input produces an empty result.
    """
    vectors = deduplicate_by_key(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label"),
        "vec_id",
        "embedding",
    )
    dedup_keys = ["label", "digest", "checksum"]
    valid_vectors = vectors.filter(_IS_VALID_VECTOR).selectExpr(
        "*", "xxhash64(embedding) AS digest", "hash(embedding) AS checksum"
    )
    with scratch_scope(vectors.sparkSession) as persist_result:
        distinct_vectors = stage(
            valid_vectors.groupBy(dedup_keys)
            .agg(
                F.expr("min(struct(vec_id, embedding)) AS first"),
                F.expr("count(*) AS copies"),
            )
            .selectExpr(
                *dedup_keys, "copies", "first.vec_id AS node", "first.embedding"
            )
            .withColumn("dimensions", F.size("embedding"))
        )
        windowed_vectors = stage(
            distinct_vectors.drop("digest", "checksum").join(
                _compute_windows(distinct_vectors, passes), "node"
            )
        )
        pass_batches = (
            range(passes.count)[start : start + _PASSES_PER_JOB]
            for start in range(0, passes.count, _PASSES_PER_JOB)
        )
        matches = reduce(
            DataFrame.unionByName,
            (
                stage(_compare_tiles(windowed_vectors, pass_ids, min_cosine))
                for pass_ids in pass_batches
            ),
        )
        duplicate_groups = (
            distinct_vectors.join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .filter("copies > 1 OR links > 0")
            .join(connected_components(matches.select("node", "root")), "node", "left")
            .selectExpr(
                *dedup_keys,
                "copies - 1 + coalesce(links, 0) AS links",
                "coalesce(component, node) AS component",
            )
        )
        members = lookup_join(
            valid_vectors.drop("embedding"),
            stage(duplicate_groups),
            dedup_keys,
            "inner",
            split_by="vec_id",
        )
        return persist_result(
            vectors.select("vec_id")
            .join(members, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
            )
            .selectExpr("*", "vec_id = component_id AS kept")
        )


def _compute_windows(distinct_vectors: DataFrame, passes: PassConfig) -> DataFrame:
    """Return per-pass arrays of sort ``positions`` and window bounds (``firsts``, ``lasts``) for each ``node``."""
    codes = distinct_vectors.select(
        "node",
        *_BLOCKING_KEY,
        F.posexplode(_make_projection_encoder(passes)("embedding")).alias(
            "pass", "code"
        ),
    )
    sorted_codes = with_global_position(
        stage(codes), "pass", *_BLOCKING_KEY, "code", "node"
    )
    window_bounds = f"least(position - {passes.window}, first) AS first, greatest(position + {passes.window}, last) AS last"
    return (
        sorted_codes.join(
            broadcast_if_small(stage(_find_long_runs(sorted_codes, passes))),
            "position",
            "left",
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(pass, position, {window_bounds}))) AS places"
            )
        )
        .selectExpr(
            "node",
            "places.position AS positions",
            "places.first AS firsts",
            "places.last AS lasts",
        )
    )


def _find_long_runs(sorted_codes: DataFrame, passes: PassConfig) -> DataFrame:
    """Return the run bounds (``first``, ``last``) for each ``position`` whose prefix run exceeds the minimum window."""
    prefix_lengths = [*range(passes.prefix_bits, _CODE_BITS, _PREFIX_STEP), _CODE_BITS]

    def join_run_bounds(df: DataFrame, bit_lengths: list[int]) -> DataFrame:
        prefixes = df.selectExpr(
            "*", f"explode(array({', '.join(map(str, bit_lengths))})) AS bits"
        )
        prefixes = prefixes.selectExpr("*", f"code >> ({_CODE_BITS} - bits) prefix")
        run_keys = ["pass", *_BLOCKING_KEY, "bits", "prefix"]
        run_bounds = prefixes.groupBy(run_keys).agg(
            F.expr("min(position) AS first"), F.expr("max(position) AS last")
        )
        return lookup_join(
            prefixes,
            stage(run_bounds.filter(f"last - first > {passes.window}")),
            run_keys,
            "inner",
            split_by="node",
        )

    fits_max_window = f"last - first < {passes.max_window}"
    runs, totals = stage_with_totals(
        join_run_bounds(sorted_codes, prefix_lengths[:1]),
        crowded=f"count_if(NOT {fits_max_window})",
    )
    if totals["crowded"] and prefix_lengths[1:]:
        runs = runs.union(
            join_run_bounds(
                runs.filter(f"NOT {fits_max_window}").select(sorted_codes.columns),
                prefix_lengths[1:],
            )
        )
    # A position's runs are nested, so the outermost bounds give its longest eligible run.
    eligible_runs = runs.filter(f"{fits_max_window} OR bits = {_CODE_BITS}").groupBy(
        "position"
    )
    return eligible_runs.agg(F.expr("min(first) AS first"), F.expr("max(last) AS last"))


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _make_projection_encoder(passes: PassConfig):
    @F.arrow_udf("array<long>")
    def projection_codes(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        codes = np.empty((len(lengths), passes.count), np.int64)
        for dimensions in np.unique(lengths):
            mask = lengths == dimensions
            unit_vectors = _l2_normalize(embeddings.filter(mask))
            for pass_id in range(passes.count):
                hyperplanes = np.random.default_rng(
                    [passes.seed, pass_id]
                ).standard_normal((dimensions, _CODE_BITS))
                codes[mask, pass_id] = (unit_vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), passes.count).cast(
            pa.list_(pa.int64())
        )

    return projection_codes


def _compare_tiles(
    windowed_vectors: DataFrame, pass_ids: range, min_cosine: float
) -> DataFrame:
    """Run the given passes and return each linked ``node`` with its count of new ``links`` and ``root``, per tile."""
    return (
        windowed_vectors.selectExpr(
            "*", f"explode(sequence({pass_ids[0]}, {pass_ids[-1]})) AS pass"
        )
        .selectExpr(
            "pass",
            *_BLOCKING_KEY,
            "node",
            "copies",
            "embedding",
            "slice(positions, 1, pass + 1) AS positions",
            "slice(lasts, 1, pass + 1) AS lasts",
            f"positions[pass] DIV {TILE_VECTORS} AS block",
            f"explode(sequence(greatest(firsts[pass], 0) DIV {TILE_VECTORS}, lasts[pass] DIV {TILE_VECTORS})) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("pass", *_BLOCKING_KEY, "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare each vector in block ``low`` with the vectors in block ``high`` that fall within its window."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    positions, window_ends = (
        _to_matrix(tile[name].combine_chunks()).T for name in ("positions", "lasts")
    )
    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
    low, high = (
        np.flatnonzero(blocks == tile[name][0].as_py()) for name in ("low", "high")
    )
    in_window = (positions[-1, low, None] < positions[-1, high]) & (
        positions[-1, high] <= window_ends[-1, low, None]
    )
    left, right = np.nonzero(
        in_window & (unit_vectors[low] @ unit_vectors[high].T >= min_cosine)
    )
    left, right = low[left], high[right]
    for position, window_end in zip(positions[:-1], window_ends[:-1]):
        outside_window = (position[right] > window_end[left]) | (
            position[left] > window_end[right]
        )
        left = left[outside_window]
        right = right[outside_window]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[find_component_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
