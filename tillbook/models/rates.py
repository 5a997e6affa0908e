"""A model that predicts a per-sale rate, such as an event probability or a share of value.

A logistic regression on the sale's features gives a base rate, which is multiplied by a per-seller
adjustment factor. All features are categorical, so the data is pre-aggregated to one weighted row
per feature combination. Every sale contributes, but the solver never rescans the ledger.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.models.logistic import DECIMAL_PLACES, fit_sparse_logistic, sigmoid
from tillbook.operators.totals import with_seller_profile
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.scratch import materialize

_FACTORS_TABLE = "seller_factors"
_WEIGHT_PRIOR_STD = 0.3


@dataclass(frozen=True)
class BaseRates:
    """Logistic regression parameters: an intercept and a weight for each known feature value."""

    intercept: float
    weights: dict[str, dict[str, float]]

    def rate(self) -> Column:
        """Compute the base rate from the feature columns. Unseen values have zero weight."""
        log_odds = F.lit(self.intercept)
        for feature, weights_by_value in self.weights.items():
            weight_map = F.from_json(
                F.lit(json.dumps(weights_by_value)), "map<string,double>"
            )
            log_odds += coalesce_zero(
                F.try_element_at(weight_map, _feature_value(feature))
            )
        return sigmoid(log_odds)


@dataclass(frozen=True)
class RateModel:
    """Base rates and a table with the adjustment ``factor`` for each known ``seller_id``."""

    base: BaseRates
    seller_factors: DataFrame

    @classmethod
    def fit(cls, training_data: DataFrame, feature_cols: Sequence[str]) -> Self:
        """Fit on sales with a ``seller_id``, the feature columns and a ``label`` from 0 to 1."""
        base = _fit_base_rates(training_data, feature_cols)
        return cls(
            base, _fit_seller_factors(training_data.withColumn("base", base.rate()))
        )

    def predict(
        self, sales: DataFrame, output_col: str, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Add each sale's predicted rate as ``output_col``; see also ``with_seller_profile``."""
        factor = F.coalesce("factor", F.lit(1.0))
        return (
            with_seller_profile(
                sales, self.seller_factors, "factor", how="left", keys_from=keys_from
            )
            .withColumn(output_col, F.least(self.base.rate() * factor, F.lit(1.0)))
            .drop("factor")
        )

    def save(self, model_dir: str) -> None:
        """Publish the model to ``model_dir``, replacing any previous version."""
        metadata = {"intercept": self.base.intercept, "weights": self.base.weights}
        with OutputFolder(self.seller_factors.sparkSession, model_dir).publishing(
            metadata
        ) as draft:
            draft.replace(_FACTORS_TABLE, self.seller_factors)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model saved in ``model_dir``."""
        release = OutputFolder(spark, model_dir).current()
        factors = release.read(_FACTORS_TABLE)
        return cls(
            BaseRates(release.notes["intercept"], release.notes["weights"]), factors
        )


def gmv_bucket() -> Column:
    """Bucket GMV on a log scale, with each bucket e times as wide as the previous one."""
    return F.expr("floor(ln(greatest(gmv, 1)))")


def _feature_value(feature: str) -> Column:
    return F.expr(f"coalesce(string({feature}), '')")


def _fit_base_rates(training_data: DataFrame, feature_cols: Sequence[str]) -> BaseRates:
    aggregated = training_data.groupBy(*feature_cols).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    tokens = F.array(
        *(
            F.concat(F.lit(f"{feature}="), _feature_value(feature))
            for feature in feature_cols
        )
    )
    aggregated = materialize(
        aggregated.select("label", "weight", tokens.alias("values")), "cells"
    )
    sum_exprs = ("coalesce(sum(weight), 0)", "coalesce(sum(label * weight), 0)")
    total_weight, label_sum, token_count = aggregated.selectExpr(
        *sum_exprs, "sum(size(values))"
    ).first()
    if not 0 < label_sum < total_weight:
        return BaseRates(
            math.log((label_sum + 0.5) / (total_weight - label_sum + 0.5)), {}
        )

    vectorizer = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=token_count
    )
    vectorizer_model = vectorizer.fit(aggregated)
    intercept, coefficients = fit_sparse_logistic(
        vectorizer_model.transform(aggregated), total_weight, _WEIGHT_PRIOR_STD
    )
    weights = {feature: {} for feature in feature_cols}
    for token, weight in zip(vectorizer_model.vocabulary, coefficients):
        feature, _, value = token.partition("=")
        weights[feature][value] = weight
    return BaseRates(intercept, weights)


def _fit_seller_factors(training_data: DataFrame) -> DataFrame:
    """Return each seller's observed-to-expected ratio, shrunk towards 1 when it has few sales.

    The prior strength is an empirical Bayes estimate: the per-sale noise variance divided by the
    between-seller variance that remains after accounting for that noise.
    """
    totals = materialize(
        training_data.filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(
            F.sum("label").alias("observed"),
            F.sum("base").alias("expected"),
            F.expr("sum(pow(label - base, 2)) AS noise"),
        ),
        "seller-rates",
    )
    # Dividing by (expected + 1)^2 weights all sizeable sellers about equally, regardless of volume.
    between_seller_variance, noise_variance = totals.selectExpr(
        """try_divide(sum((pow(observed - expected, 2) - noise) / pow(expected + 1, 2)),
                      sum(pow(expected / (expected + 1), 2)))""",
        "try_divide(sum(noise), sum(expected))",
    ).first()
    prior_strength = max(noise_variance or 0.0, 0.01) / max(
        between_seller_variance or 0.0, 0.01
    )
    factor = (F.col("observed") + prior_strength) / (F.col("expected") + prior_strength)
    return totals.select("seller_id", F.round(factor, DECIMAL_PLACES).alias("factor"))
