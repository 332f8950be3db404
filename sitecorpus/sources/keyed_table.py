"""A merge-on-read table that supports upserts and exposes one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitecorpus.runtime.bloom import semi_join
from sitecorpus.runtime.ranking import first_per_group
from sitecorpus.runtime.staging import store_with_totals
from sitecorpus.sources.commits import Commit, generate_part_name, count_parts_to_keep


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the first row by ``order`` for each ``key``, across all merges.

    Precedence depends only on row values, so merges are idempotent and may arrive late or out of order. A merge writes
    only its own rows, and reads deduplicate by key. Beyond ``max_parts``, the newest parts are compacted into one.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    order: Sequence[str]
    max_parts: int = 8

    def exists(self) -> bool:
        return Commit.read(self.spark, self.folder).version > 0

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows matching ``among``, a materialized table of some key columns."""
        commit = Commit.read(self.spark, self.folder)
        return self._winners(commit, commit.record.get("parts", []), among)

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, filling missing columns with nulls."""
        commit = Commit.read(self.spark, self.folder)
        typed_df = rows.to(StructType.fromDDL(self.schema))
        parts = [
            *commit.record.get("parts", []),
            self._write(commit, first_per_group(typed_df, self.key, self.order)),
        ]
        if len(parts) > self.max_parts:
            keep_count = count_parts_to_keep(parts)
            parts[keep_count:] = [
                self._write(commit, self._winners(commit, parts[keep_count:]))
            ]
        commit.advance({"parts": [part for part in parts if part["rows"]]})

    def _winners(
        self,
        commit: Commit,
        parts: list[dict[str, Any]],
        among: DataFrame | None = None,
    ) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(
            *(commit.path(part["part"]) for part in parts)
        )
        if among is not None:
            df = semi_join(df, among, *among.columns).select(df.columns)
        return first_per_group(df, self.key, self.order) if len(parts) > 1 else df

    def _write(self, commit: Commit, rows: DataFrame) -> dict[str, Any]:
        part_name = generate_part_name()
        return {
            "part": part_name,
            **store_with_totals(rows, commit.path(part_name), rows="count(*)")[1],
        }
