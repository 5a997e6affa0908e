"""Predict the refunded share of a sale's value, to size the reserve withheld from its payout."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.rates import RateModel, gmv_bucket
from tillbook.operators.totals import with_seller_profile

# All features are known at the time of sale, before any refund, so there is no target leakage.
_FEATURE_COLUMNS = ("category", "payment_method", "size")

_REFUND_SHARE = (
    "least(greatest(double(coalesce(refund_amount, 0)) / double(gmv), 0), 1)"
)


def _build_features(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    positive_sales = with_seller_profile(
        sales.filter("gmv > 0"), sellers, "category", how="left"
    )
    return positive_sales.withColumns(
        {"size": gmv_bucket(), "label": F.expr(_REFUND_SHARE)}
    )


def train(ledger: DataFrame, sellers: DataFrame, cutoff: date) -> RateModel:
    """Train the model on all sales with positive GMV dated before the cutoff."""
    training_sales = ledger.filter(F.col("transaction_date") < cutoff)
    return RateModel.fit(_build_features(training_sales, sellers), _FEATURE_COLUMNS)


def score(model: RateModel, sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the ``expected_share`` and the share refunded to date for sales with positive GMV."""
    scored = model.predict(
        _build_features(sales, sellers), "expected_share", keys_from=sales
    )
    return scored.selectExpr(
        "transaction_id", "expected_share", "label AS actual_share"
    )
