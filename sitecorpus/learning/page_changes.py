"""Predict which pages will change by the next build, so that a crawl can prioritize them.

The model starts from the overall change rate and adjusts it for the page's section (its parent directory, such as
news), for that section within its source, and for the page itself. Each adjustment is shrunk toward zero when its
group has few observations or its level has low between-group variance (Bühlmann credibility).
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.versions import PAGE_KEY, build_page_states
from sitecorpus.runtime import files
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import store_with_totals

_GROUPING_LEVELS = {
    "section": ["section"],
    "source_section": ["source_system", "section"],
    "page": PAGE_KEY,
}
_SECTION = "IF(size(split(page_id, '__')) > 2, element_at(split(page_id, '__'), -2), '') AS section"
_MIN_PROBABILITY = 0.001


def build_change_examples(published: DataFrame, builds: DataFrame) -> DataFrame:
    """Build a training example for each page present in two consecutive states of a source.

    ``changed`` is the label, and ``is_last`` indicates whether the second state is the most recent one.
    """
    window = "PARTITION BY source_system, page_id ORDER BY state"
    changed_sql = f"IF(lag(state) OVER ({window}) = state - 1, lag(content_hash) OVER ({window}) != content_hash, NULL)"
    examples = build_page_states(published, builds).selectExpr(
        *PAGE_KEY, f"{changed_sql} AS changed", "state = last_state AS is_last"
    )
    return examples.filter("changed IS NOT NULL")


@dataclass(frozen=True)
class ChangeModel:
    """A page change model stored in ``folder`` as ``model.json`` and one table of group statistics per level.

    ``variances`` maps each level to its between-group variance.
    """

    folder: str
    base_rate: float
    variances: dict[str, float]

    @classmethod
    def train(cls, examples: DataFrame, folder: str) -> "ChangeModel":
        """Train on materialized `build_change_examples` output and save the model to a new folder.

        With no examples, the model predicts 0.5.
        """
        model = cls(
            folder,
            examples.selectExpr("coalesce(avg(int(changed)), 0.5D)").first()[0],
            {},
        )
        for level, key_cols in _GROUPING_LEVELS.items():
            residuals = model._predictions(examples).selectExpr(
                "*", "int(changed) - change_probability AS error"
            )
            group_stats = residuals.groupBy(key_cols).agg(
                F.expr("double(count(*)) AS examples"),
                F.expr("sum(error) AS excess"),
                F.expr("sum(error * error) AS squares"),
                F.expr("avg(change_probability * (1 - change_probability)) AS noise"),
            )
            # The mean pairwise product of residuals within a group estimates the between-group variance.
            variance_sql = "try_divide(sum(excess * excess - squares), sum(examples * (examples - 1)))"
            _, totals = store_with_totals(
                group_stats,
                f"{folder}/{level}",
                variance=f"coalesce({variance_sql}, 0)",
            )
            if totals["variance"] > 0:
                model = cls(
                    folder,
                    model.base_rate,
                    model.variances | {level: round(totals["variance"], 12)},
                )
        model_json = json.dumps(
            {"base_rate": model.base_rate, "variances": model.variances}, indent=2
        )
        files.write_text(examples.sparkSession, f"{folder}/model.json", model_json)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChangeModel":
        return cls(folder, **json.loads(files.read_text(spark, f"{folder}/model.json")))

    def predict(self, pages: DataFrame) -> DataFrame:
        """Add ``change_probability`` to rows with a ``source_system`` and ``page_id``."""
        return self._predictions(pages).select(*pages.columns, "change_probability")

    def _predictions(self, pages: DataFrame) -> DataFrame:
        def clamp_sql(expr: str) -> str:
            return (
                f"least(greatest({expr}, {_MIN_PROBABILITY}D), {1 - _MIN_PROBABILITY}D)"
            )

        predictions = pages.selectExpr(
            "*", _SECTION, f"{clamp_sql(f'{self.base_rate}D')} AS change_probability"
        )
        for level, variance in self.variances.items():
            key_cols = _GROUPING_LEVELS[level]
            schema = (
                ", ".join(f"{name} string" for name in key_cols)
                + ", examples double, excess double, noise double"
            )
            group_stats = pages.sparkSession.read.schema(schema).parquet(
                f"{self.folder}/{level}"
            )
            effects = group_stats.selectExpr(
                *key_cols,
                f"{variance}D * excess / ({variance}D * examples + noise) AS effect",
            )
            predictions = lookup_join(
                predictions, effects, key_cols, "left", split_by="page_id"
            ).selectExpr(
                "* EXCEPT (change_probability, effect)",
                f"{clamp_sql('change_probability + coalesce(effect, 0)')} AS change_probability",
            )
        return predictions
