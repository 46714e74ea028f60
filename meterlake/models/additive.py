"""Linear and logistic regression models with one coefficient per factor level.

Trips with identical factor levels are aggregated into one weighted row before fitting, so the trips
are scanned only once and the cost of a solver iteration does not scale with the trip count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources import workspace


@dataclass(frozen=True)
class AdditiveModel:
    """A regression of ``target`` on integer-coded ``factors`` and the numeric features ``slopes``.

    A ``binomial`` target is modelled as a probability. L2 regularisation shrinks the coefficients
    towards zero, roughly as if each had ``prior_trips`` extra trips showing no effect. Null is
    treated as its own factor level, and levels not seen in training have no effect.
    """

    target: str
    factors: tuple[str, ...]
    slopes: tuple[str, ...]
    family: Literal["gaussian", "binomial"] = "gaussian"
    prior_trips: float = 10.0

    def fit(self, train_df: DataFrame) -> PipelineModel | None:
        """Return a fitted pipeline that can be saved, or ``None`` if there is no training data."""
        target = F.col(self.target).cast("double")
        # Logistic regression only accepts labels of 0 and 1, so group by the outcome as well.
        outcome = [target.alias("outcome")] if self.family == "binomial" else []
        aggregated = workspace.checkpoint(
            self._with_levels(train_df)
            .groupBy(*self._factor_columns("level"), *outcome)
            .agg(
                F.count("*").alias("weight"),
                F.avg(target).alias("label"),
                *(F.avg(name).alias(name) for name in self.slopes),
            )
        )
        ranges = (F.max(name) - F.min(name) for name in self.slopes)
        trip_count, *ranges = aggregated.agg(F.sum("weight"), *ranges).first()
        if not trip_count:
            return None
        # Drop near-constant features: the solver divides by the standard deviation and would stall.
        numeric_features = [
            name for name, value_range in zip(self.slopes, ranges) if value_range > 1e-6
        ]
        return self._pipeline(
            numeric_features, penalty=self.prior_trips / trip_count
        ).fit(aggregated)

    def predict(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add the predicted target as ``estimate``; return no rows if ``model`` is ``None``."""
        if model is None:
            return df.limit(0).withColumn("estimate", F.lit(None).cast("double"))
        is_binomial = self.family == "binomial"
        estimate = (
            vector_to_array("probability")[1] if is_binomial else F.col("prediction")
        )
        scored = model.transform(self._with_levels(df))
        return scored.select(*df.columns, estimate.alias("estimate"))

    def _with_levels(self, df: DataFrame) -> DataFrame:
        levels = (
            F.coalesce(F.col(name).cast("string"), F.lit("null"))
            for name in self.factors
        )
        return df.withColumns(dict(zip(self._factor_columns("level"), levels)))

    def _pipeline(self, numeric_features: list[str], penalty: float) -> Pipeline:
        level_columns, index_columns, vector_columns = map(
            self._factor_columns, ("level", "code", "vector")
        )
        params = {"weightCol": "weight", "regParam": penalty, "standardization": False}
        # L-BFGS stores only a few coefficient vectors, so factor cardinality is not limited.
        if self.family == "binomial":
            estimator = LogisticRegression(family="binomial", **params)
        else:
            estimator = LinearRegression(solver="l-bfgs", **params)
        # Unseen levels get the indexer's last index, which the encoder maps to an all-zero vector.
        return Pipeline(
            stages=[
                StringIndexer(
                    inputCols=level_columns,
                    outputCols=index_columns,
                    handleInvalid="keep",
                ),
                OneHotEncoder(inputCols=index_columns, outputCols=vector_columns),
                VectorAssembler(
                    inputCols=[*numeric_features, *vector_columns], outputCol="features"
                ),
                estimator,
            ]
        )

    def _factor_columns(self, suffix: str) -> list[str]:
        return [f"{name}_{suffix}" for name in self.factors]
