"""Broker segmentation by sales volume and price level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, ln, stddev_pop, struct

from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import materialize

# A feature with a standard deviation below this threshold is constant up to floating-point error.
_MIN_STDDEV = 1e-9


def broker_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each broker a ``segment`` using k-means on standardised log sale count and mean log price.

    This allows brokers to be compared with their peers rather than the whole market. Segments are numbered in
    ascending order of sales volume.
    """
    brokers = materialize(
        Dataset(spark, data_dir)
        .sales("sale_price")
        .filter("broker_id IS NOT NULL AND sale_price > 0")
        .groupBy("broker_id")
        .agg(
            count("*").alias("sale_count"),
            avg(ln("sale_price")).alias("mean_log_price"),
        ),
        "brokers",
    )
    feature_cols = [ln("sale_count"), F.col("mean_log_price")]
    stats = brokers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(feature_cols, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return brokers.withColumn("segment", lit(0))

    broker_features = brokers.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=1e-2).fit(broker_features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    volume_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(broker_features).select(
        *brokers.columns, volume_ranks[F.col("prediction")].alias("segment")
    )
