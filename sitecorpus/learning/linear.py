"""Linear models fitted with Spark ML and saved as a small JSON file that any search process can load."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.runtime import files


@dataclass(frozen=True)
class LinearModel:
    weights: dict[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, feature_cols: Collection[str]
    ) -> "LinearModel":
        """Fit a linear estimator on ``feature_cols``, using the ``label`` column as the target."""
        vector = array_to_vector(
            F.expr(f"array({', '.join(f'double({name})' for name in feature_cols)})")
        )
        model = estimator.fit(examples.withColumn("features", vector))
        # Round for reproducibility: the last digits depend on task completion order.
        weights = {
            name: round(float(weight), 9)
            for name, weight in zip(feature_cols, model.coefficients.toArray())
        }
        return cls(weights, round(model.intercept, 9))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls(**json.loads(files.read_text(spark, f"{folder}/model.json")))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(
            spark, f"{folder}/model.json", json.dumps(asdict(self), indent=2)
        )

    @property
    def score(self) -> str:
        """SQL expression that computes the model's score from a row's feature columns."""
        return " + ".join(
            [
                f"{self.intercept}D",
                *(f"{weight}D * {name}" for name, weight in self.weights.items()),
            ]
        )
