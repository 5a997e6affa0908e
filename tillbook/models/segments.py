"""Cluster sellers into behavioural segments that complement their assigned tiers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.actions import run_concurrently
from tillbook.operators.totals import seller_totals
from tillbook.sources.scratch import materialize

FEATURES = {
    "log_sales": "ln(transactions)",
    "log_ticket": "log1p(greatest(double(total_gmv) / transactions, 0))",
    "refund_share": "refunded / transactions",
    "discrepancy_share": "discrepancy_count / transactions",
    "hold_share": "on_hold_count / transactions",
}

# Features with a standard deviation at or below this are treated as constant and not clustered on.
_EPSILON = 1e-12


def cluster_sellers(
    ledger: DataFrame, sellers: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return the five features and zero-based ``segment`` of each registered seller with sales.

    Runs k-means on the standardized features with ``num_runs`` seeds and keeps the lowest-cost
    model. Segments are numbered in ascending order of their sellers' typical sales count.
    """
    totals = seller_totals(
        ledger,
        sellers.select("seller_id"),
        refunded=F.expr("count_if(refund_amount > 0)"),
    )
    seller_features = materialize(
        totals.selectExpr(
            "seller_id", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        ),
        "seller-features",
    )
    moments = seller_features.selectExpr(
        *(f"array(avg({n}), stddev_pop({n}))" for n in FEATURES)
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / std
        for name, (mean, std) in zip(FEATURES, moments)
        if std and std > _EPSILON
    ]
    if not scaled_cols:
        return seller_features.select("seller_id", F.lit(0).alias("segment"), *FEATURES)

    feature_vectors = seller_features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    fit_tasks = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit,
            feature_vectors,
        )
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(ledger.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(feature_vectors).select(
        "seller_id", F.get(segment_by_cluster, "prediction").alias("segment"), *FEATURES
    )
