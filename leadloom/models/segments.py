"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.customers import customer_purchases
from leadloom.operators.staging import stage
from leadloom.periods import AS_OF
from leadloom.plans.cleaning import Dataset
from leadloom.session import run_concurrently

RFM_FEATURES = ("recency_days", "frequency", "monetary")
_CELLS_PER_STDDEV = 64


def compute_rfm_features(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last purchase, number of distinct purchase days and total spend."""
    return (
        customer_purchases(invoices)
        .filter(F.col("invoice_date") <= as_of)
        .groupBy("customer")
        .agg(
            F.datediff(F.lit(as_of), F.max("invoice_date")).alias("recency_days"),
            F.count_distinct("invoice_date").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )


def customer_segments(
    rfm: DataFrame, segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Add a `segment` column from k-means on standardised log RFM features, numbered by ascending spend.

    Customers are pre-aggregated into fine grid cells, so the iteration cost is independent of the customer count.
    """
    rfm = stage(rfm)
    features = _standardised(rfm)
    cells = _weighted_cells(
        rfm, features, [F.floor(feature * _CELLS_PER_STDDEV) for feature in features]
    )
    if cells.count() < segments:
        cells = _weighted_cells(rfm, features, features)
        segments = min(segments, cells.count())
    if segments < 2:
        return rfm.withColumn("segment", F.lit(0))
    fits = run_concurrently(
        rfm.sparkSession,
        [partial(_fit_kmeans, cells, segments, seed) for seed in range(num_restarts)],
    )
    _, centroids = min(fits, key=lambda fit: fit[0])
    distances = F.array(
        *(
            sum(
                (feature - float(value)) ** 2
                for feature, value in zip(features, centroid)
            )
            for centroid in sorted(centroids, key=lambda centroid: centroid[-1])
        )
    )
    return rfm.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardised(rfm: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    stats = rfm.agg(
        *(
            F.array(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
            for col in log_features
        )
    )
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats.first())
    ]


def _weighted_cells(
    rfm: DataFrame, features: list[Column], cell_keys: list[Column]
) -> DataFrame:
    centroid = array_to_vector(F.array(*map(F.avg, features))).alias("features")
    return stage(
        rfm.groupBy(*cell_keys)
        .agg(centroid, F.count("*").alias("weight"))
        .select("features", "weight")
    )


def _fit_kmeans(
    cells: DataFrame, segments: int, seed: int
) -> tuple[float, list[np.ndarray]]:
    """Run k-means once and return the sum of squared distances and the centroids."""
    model = KMeans(
        k=segments,
        weightCol="weight",
        seed=seed,
        initSteps=segments,
        maxIter=200,
        tol=1e-3,
    ).fit(cells)
    return model.summary.trainingCost, model.clusterCenters()


def run_customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customer_segments(
        compute_rfm_features(Dataset(spark, data_dir).invoices, as_of)
    )
