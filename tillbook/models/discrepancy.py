"""Predict the probability that a sale ends in discrepancy status, to prioritize reviews."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.settlement import expected_payout
from tillbook.models.rates import RateModel, gmv_bucket
from tillbook.operators.totals import with_seller_profile
from tillbook.policy import DISCREPANCY

# To avoid target leakage, no feature is derived from status, discrepancy_amount or net_payout.
_FEATURE_COLUMNS = (
    "payment_method",
    "route",
    "tier",
    "category",
    "month_end",
    "is_new",
    "size",
    "margin",
)


def _build_features(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    profile_cols = ("tier", "category", "region", "onboarding_date")
    return with_seller_profile(sales, sellers, *profile_cols, how="left").withColumns(
        {
            "route": F.concat_ws("/", "region", "payment_method"),
            "month_end": F.expr(
                "datediff(last_day(transaction_date), transaction_date) < 3"
            ),
            "is_new": F.expr("datediff(transaction_date, onboarding_date) < 180"),
            "size": gmv_bucket(),
            # An error that makes a small payout negative results in a hold, not a discrepancy.
            "margin": F.width_bucket(expected_payout(), F.lit(0), F.lit(500), 2),
            "is_discrepancy": F.col("status") == DISCREPANCY,
        }
    )


def train(ledger: DataFrame, sellers: DataFrame, cutoff: date) -> RateModel:
    """Train the model on all sales dated before the cutoff."""
    training_data = _build_features(
        ledger.filter(F.col("transaction_date") < cutoff), sellers
    )
    return RateModel.fit(
        training_data.withColumn("label", F.expr("double(is_discrepancy)")),
        _FEATURE_COLUMNS,
    )


def score(model: RateModel, sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each sale's predicted discrepancy ``probability`` and its actual label."""
    scored = model.predict(
        _build_features(sales, sellers), "probability", keys_from=sales
    )
    return scored.select("transaction_id", "probability", "is_discrepancy")
