"""Top-N rows per group, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.runtime.staging import stage

SHALLOW_LIMIT = 999
"""The highest rank limit that Spark pushes down to each input partition before the shuffle."""


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"{partition_clause} ORDER BY {', '.join(f'{item} NULLS LAST' for item in order_by)}"


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` lists ``"column"`` or ``"column DESC"``; nulls sort last."""
    return top_per_group(df, keys, order_by, 1, rank="_first").drop("_first")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the new column ``rank``.

    With no ``keys``, the table is one group, which Spark executes as a top-k rather than a single-task sort.
    """
    if limit < 0:
        raise ValueError(f"The limit must not be negative: {limit}")
    if limit > SHALLOW_LIMIT:
        return _top_by_ranges(df, keys, order_by, limit, rank)
    return df.selectExpr(
        "*", f"row_number() OVER ({_window_spec_sql(keys, order_by)}) AS {rank}"
    ).filter(f"{rank} <= {limit}")


def top_by_group_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: str,
    max_limit: int,
) -> DataFrame:
    """Like `top_per_group`, but read each group's limit from the column ``limit``, capped at ``max_limit``."""
    ranked_df = top_per_group(
        df.filter(f"{limit} <= {SHALLOW_LIMIT}"),
        keys,
        order_by,
        min(max_limit, SHALLOW_LIMIT),
    )
    if max_limit > SHALLOW_LIMIT:
        ranked_df = ranked_df.unionByName(
            top_per_group(
                df.filter(f"{limit} > {SHALLOW_LIMIT}"), keys, order_by, max_limit
            )
        )
    return ranked_df.filter(f"rank <= {limit}")


def _top_by_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int, rank: str
) -> DataFrame:
    """Rank rows within equal-sized range partitions, offset by the group's row count in earlier partitions."""
    sort_keys = [
        (
            F.desc_nulls_last(item.removesuffix(" DESC"))
            if item.endswith(" DESC")
            else F.asc_nulls_last(item)
        )
        for item in (*keys, *order_by)
    ]
    range_keys = [*keys, "_range"]
    # A range boundary cannot split duplicate rows, so collapse them into one row with a count before sorting.
    distinct_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    partitioned_df = stage(
        distinct_df.repartitionByRange(*sort_keys).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )

    def preceding_count_sql(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        return f"sum(_copies) OVER ({_window_spec_sql(partition_cols, order_cols)} ROWS UNBOUNDED PRECEDING) - _copies"

    offsets_df = stage(
        partitioned_df.groupBy(*range_keys)
        .agg(F.expr("sum(_copies) AS _copies"))
        .selectExpr(*range_keys, f"{preceding_count_sql(keys, ['_range'])} AS _offset")
        .filter(f"_offset < {limit}")
    )
    ranks_sql = f"sequence(int(_before + 1), int(least(_before + _copies, {limit})))"
    return (
        partitioned_df.join(offsets_df, range_keys)
        .selectExpr(
            "*", f"_offset + {preceding_count_sql(range_keys, order_by)} AS _before"
        )
        .filter(f"_before < {limit}")
        .selectExpr(*df.columns, f"explode({ranks_sql}) AS {rank}")
    )
