"""Models for predicting a property's sale price and its probability of selling quickly.

Both are linear models on hashed features, so model size is fixed regardless of cardinality (such as city
spelling variants) and unseen values have no effect. Training data is pre-aggregated into weighted rows, so the
optimiser does not rescan the sales on each iteration.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    zeroifnull,
)

from dimkit.functions.dates import date_literal, months_since
from dimkit.functions.parsing import parse_amount, parse_listing_date
from dimkit.functions.text import fold_name
from dimkit.model import DIM_PROPERTY
from dimkit.operators.dedupe import get_earliest_per_key
from dimkit.operators.history import version_order
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import (
    exists,
    materialize,
    move,
    scratch_folder,
    create_small_dataframe,
)

_ATTRIBUTES = ["city", "property_type", "bedrooms"]
_HASHED_FEATURES = 2**15

# Measure the trend from a fixed date so that a saved model stays valid with a later cutoff.
_TREND_ORIGIN = date(2024, 1, 1)


def sale_price_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    model_path: str | None = None,
    months_back: int = 36,
    months_ahead: int = 12,
    num_features: int = _HASHED_FEATURES,
) -> DataFrame:
    """Predict prices for sales on or after ``cutoff`` with a model trained on earlier sales.

    Log price is regressed on city, property type, bedrooms and a time trend. The trend is clamped to ``months_back``
    before and ``months_ahead`` after the cutoff. The model is saved to and loaded from ``model_path``; training is
    skipped if a model already exists there.
    """
    sales = Dataset(spark, data_dir).listed_sales(
        ["sale_date", "sale_price"], _normalize_attributes()
    )
    sales = sales.filter("sale_price > 0").withColumn(
        "trend", _trend_feature(cutoff, months_back, months_ahead)
    )
    is_train = col("sale_date") < date_literal(cutoff)

    # Square-root weighting prevents one large development from dominating its city's price level.
    weighted_df = (
        sales.filter(is_train)
        .groupBy(*_ATTRIBUTES, "trend")
        .agg(avg(ln("sale_price")).alias("label"), sqrt(count("*")).alias("weight"))
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, solver="l-bfgs", maxIter=30, tol=1e-4
    )
    model_path = model_path or scratch_folder(spark, "sale_price_model")
    _fit_and_save_if_missing(
        regression, weighted_df, ["trend"], num_features, model_path
    )

    model = LinearRegressionModel.load(model_path)
    scored = model.transform(
        _with_features(sales.filter(~is_train), ["trend"], model.numFeatures)
    )
    return scored.select(
        "transaction_id", "sale_price", exp("prediction").alias("predicted_price")
    )


def quick_sale_model(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2023, 1, 1),
    score_from: date = date(2024, 1, 1),
    score_until: date = date(2024, 6, 30),
    within_days: int = 90,
    model_path: str | None = None,
    num_features: int = _HASHED_FEATURES,
) -> DataFrame:
    """Return the probability of a sale ``within_days`` and the actual outcome for listings from ``score_from`` on.

    This identifies listings likely to need a price cut or more marketing. A logistic regression is trained on earlier
    listings, using the attributes and asking price of each property's first version. The model is saved to and loaded
    from ``model_path``; training is skipped if a model already exists there.
    """
    dataset = Dataset(spark, data_dir)
    first_versions = get_earliest_per_key(
        dataset.versions(DIM_PROPERTY), ["property_id"], version_order(DIM_PROPERTY)
    )
    log_price = ln(parse_amount("price"))
    listings = first_versions.select(
        "property_id",
        *_normalize_attributes(),
        parse_listing_date("listing_date").alias("listed_on"),
        zeroifnull(F.round(log_price - lit(16), 1)).alias("log_price"),
        log_price.isNull().alias("unpriced"),
    ).filter(
        col("listed_on").between(date_literal(train_from), date_literal(score_until))
    )
    sale_dates = (
        dataset.sales("sale_date")
        .selectExpr("property_id AS sold_id", "sale_date")
        .distinct()
    )
    sold_in_window = expr("property_id = sold_id") & datediff(
        "sale_date", "listed_on"
    ).between(0, within_days)
    outcomes = listings.join(sale_dates, sold_in_window, "left").groupBy(
        *listings.columns
    )
    outcomes = materialize(
        outcomes.agg(expr("count(sold_id) > 0 AS sold_quickly")), "outcomes"
    )
    is_train = col("listed_on") < date_literal(score_from)
    extra_cols = ["log_price", "unpriced"]

    weighted_df = (
        outcomes.filter(is_train)
        .groupBy(
            *_ATTRIBUTES, *extra_cols, col("sold_quickly").cast("double").alias("label")
        )
        .agg(count("*").cast("double").alias("weight"))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    model_path = model_path or scratch_folder(spark, "quick_sale_model")
    _fit_and_save_if_missing(
        regression, weighted_df, extra_cols, num_features, model_path
    )

    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        _with_features(outcomes.filter(~is_train), extra_cols, model.numFeatures)
    )
    return scored.select(
        "property_id",
        "sold_quickly",
        vector_to_array("probability")[1].alias("probability"),
    )


def _trend_feature(cutoff: date, months_back: int, months_ahead: int) -> Column:
    """Return the sale month in years since ``_TREND_ORIGIN``, clamped to the given range around the cutoff."""
    month_offset = least(
        greatest(months_since(cutoff, "sale_date"), lit(-months_back)),
        lit(months_ahead),
    )
    return (months_since(_TREND_ORIGIN, date_literal(cutoff)) + month_offset) / 12


def _normalize_attributes() -> list[Column]:
    """Normalise case and whitespace in the attribute columns and replace nulls with empty strings."""
    return [coalesce(fold_name(name), lit("")).alias(name) for name in _ATTRIBUTES]


def _with_features(
    df: DataFrame, extra_cols: list[str], num_features: int
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_ATTRIBUTES, *extra_cols],
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(df)


def _fit_and_save_if_missing(
    estimator: Estimator,
    weighted_df: DataFrame,
    extra_cols: list[str],
    num_features: int,
    model_path: str,
) -> None:
    """Fit a model if none exists, saving to a temporary path and renaming so a partial write is never loaded."""
    spark = weighted_df.sparkSession
    if exists(spark, model_path):
        return
    # A weak prior on labels 0 and 1 keeps the model well defined when the training data is empty or degenerate.
    prior = create_small_dataframe(
        spark, [(0.0, 1e-6), (1.0, 1e-6)], {"label": "double", "weight": "double"}
    )
    train_df = materialize(weighted_df, "cells").unionByName(
        prior.coalesce(1), allowMissingColumns=True
    )
    temp_path = f"{model_path.rstrip('/')}.draft-{uuid.uuid4().hex}"
    estimator.fit(_with_features(train_df, extra_cols, num_features)).save(temp_path)
    move(spark, temp_path, model_path)
