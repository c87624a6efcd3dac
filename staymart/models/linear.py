"""Generalised linear models over low-cardinality features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit

from staymart.sources.folders import VersionLog
from staymart.sources.scratch import materialize

Family = Literal["gaussian", "binomial"]


def _to_numeric(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM with weights keyed by feature name. Null features are treated as 0."""

    family: Family
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label_col: str,
        family: Family,
    ) -> LinearModel:
        """Fit on the labelled rows. If there are none, all weights are 0.

        Rows with identical features are aggregated to a mean label, weighted by row count. This
        gives the same fit but scans the input only once, regardless of the number of iterations.
        """
        aggregated = (
            df.dropna(subset=label_col)
            .groupBy(
                *(
                    _to_numeric(feature).alias(name)
                    for name, feature in features.items()
                )
            )
            .agg(
                avg(col(label_col).cast("double")).alias("label"),
                count("*").alias("rows"),
            )
        )
        training = materialize(aggregated, "training")
        if training.isEmpty():
            return cls(family, 0.0, {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        regression = GeneralizedLinearRegression(
            family=family, weightCol="rows", regParam=1e-4, tol=1e-3
        )
        fitted = regression.fit(vectors)
        return cls(
            family, fitted.intercept, dict(zip(features, fitted.coefficients.tolist()))
        )

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the expected value of the label as a native column expression."""
        terms = (
            weight * _to_numeric(features[name])
            for name, weight in self.weights.items()
        )
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.family == "binomial" else score

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as the latest version at `location`."""
        version_log = VersionLog(spark, f"{location}/model")
        version_log.publish(version_log.latest() + 1, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearModel:
        """Load the latest model version from `location`."""
        version_log = VersionLog(spark, f"{location}/model")
        if not (version := version_log.latest()):
            raise FileNotFoundError(f"No model has been saved at {location}")
        return cls(**version_log.read(version))
