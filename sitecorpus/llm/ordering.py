"""Global row numbering without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame

from sitecorpus.runtime.staging import stage

_ROW_BITS = 33
"""Number of low bits of ``monotonically_increasing_id()`` that hold the row index within a partition."""


def with_global_position(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each row's zero-based global ``position``, ordered by ``sort_cols``, which must have no ties."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_index_sql = f"monotonically_increasing_id() % {1 << _ROW_BITS} AS place"
    return concat_shards(
        stage(
            sorted_df.selectExpr("*", "spark_partition_id() AS shard", local_index_sql)
        )
    )


def concat_shards(df: DataFrame) -> DataFrame:
    """Replace ``shard`` and the within-shard index ``place`` with a global ``position``, taking shards in order."""
    shard_sizes = dict(df.groupBy("shard").count().collect())
    offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    position_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[shard] + place AS position"
    return df.selectExpr("*", position_sql).drop("shard", "place")
