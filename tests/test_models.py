"""Test the models for expected output rows, valid predictions on any dataset, and accuracy on held-out months."""

import shutil
from collections import Counter
from datetime import date
from math import isfinite, log
from statistics import fmean, median

import numpy as np

from dimkit.model import FACT_SCHEMA
from dimkit.plans.models.demand import city_sales_forecast
from dimkit.plans.models.segments import broker_segments
from dimkit.plans.models.valuation import quick_sale_model, sale_price_model
from tests.brute_force import amount, current_properties, day, group_by
from tests.support import assert_same_rows, read_rows, write_parquet

CUTOFF = date(2024, 10, 1)


def listed_sales(data_dir):
    """Return sales of current properties that have a valid date, adding parsed values and the property's city."""
    properties = current_properties(read_rows(data_dir, "stored_dim_property"))
    return [
        {
            **row,
            "day": sale_date,
            "price": amount(row["sale_price"]),
            "city": properties[row["property_id"]]["city"],
        }
        for row in read_rows(data_dir, "stored_fact_sales")
        if row["property_id"] in properties and (sale_date := day(row["sale_date"]))
    ]


def write_dataset_with_sales(data_dir, output_dir, sales):
    shutil.copyfile(
        f"{data_dir}/stored_dim_property.parquet",
        output_dir / "stored_dim_property.parquet",
    )
    write_parquet(
        output_dir / "stored_fact_sales.parquet",
        FACT_SCHEMA,
        [row.values() for row in sales],
    )
    return str(output_dir)


def test_price_model_predicts_positive_price_for_every_holdout_sale(spark, data_dir):
    rows = sale_price_model(spark, data_dir).collect()
    holdout_sales = [
        (s["transaction_id"], s["price"])
        for s in listed_sales(data_dir)
        if s["price"] and s["day"] >= CUTOFF
    ]
    assert_same_rows([row[:2] for row in rows], holdout_sales)
    assert all(
        isfinite(row.predicted_price) and row.predicted_price > 0 for row in rows
    )


def test_price_model_halves_median_baseline_error(spark, medium_data):
    baseline_price = median(
        s["price"]
        for s in listed_sales(medium_data)
        if s["price"] and s["day"] < CUTOFF
    )
    rows = sale_price_model(spark, medium_data).collect()
    model_error = median(abs(log(row.predicted_price / row.sale_price)) for row in rows)
    assert model_error <= 0.5 * median(
        abs(log(baseline_price / row.sale_price)) for row in rows
    )


def test_holdout_prices_do_not_leak_into_price_model(spark, small_data, tmp_path):
    sales = read_rows(small_data, "stored_fact_sales")
    for sale in sales:
        if (
            amount(sale["sale_price"])
            and (day(sale["sale_date"]) or date.min) >= CUTOFF
        ):
            sale["sale_price"] = "1"
    original, altered = (
        sale_price_model(spark, dataset_dir).drop("sale_price").collect()
        for dataset_dir in (
            small_data,
            write_dataset_with_sales(small_data, tmp_path, sales),
        )
    )
    assert_same_rows(altered, original, rel=1e-6)


def test_saved_price_model_scores_later_sales_without_retraining(
    spark, small_data, tmp_path
):
    model_path = str(tmp_path / "model")
    initial_rows = sale_price_model(spark, small_data, model_path=model_path).collect()
    rescored_rows = sale_price_model(
        spark, small_data, date(2024, 12, 1), model_path
    ).collect()
    december_ids = {
        s["transaction_id"]
        for s in listed_sales(small_data)
        if s["day"].isoformat()[:7] == "2024-12"
    }
    assert december_ids
    assert_same_rows(
        *(
            [row for row in rows if row.transaction_id in december_ids]
            for rows in (rescored_rows, initial_rows)
        )
    )


def test_models_score_without_usable_training_data(spark, odd_data):
    prices = sale_price_model(spark, odd_data, cutoff=date(1800, 1, 1)).collect()
    assert prices and all(
        isfinite(row.predicted_price) and row.predicted_price > 0 for row in prices
    )
    probabilities = quick_sale_model(
        spark, odd_data, score_from=date(2023, 1, 1)
    ).collect()
    assert probabilities and all(0 <= row.probability <= 1 for row in probabilities)


def first_listing_dates(data_dir):
    versions = sorted(
        read_rows(data_dir, "stored_dim_property"),
        key=lambda v: (v["start_date"], v["property_key"]),
    )
    return {
        row["property_id"]: day(row["listing_date"], "-") or date.min
        for row in reversed(versions)
    }


def test_quick_sale_model_scores_every_new_listing(spark, data_dir):
    sales_by_property = group_by(
        read_rows(data_dir, "stored_fact_sales"), lambda sale: sale["property_id"]
    )
    expected = [
        (
            property_id,
            any(
                0 <= ((day(sale["sale_date"]) or date.min) - listing_date).days <= 90
                for sale in sales_by_property[property_id]
            ),
        )
        for property_id, listing_date in first_listing_dates(data_dir).items()
        if date(2024, 1, 1) <= listing_date <= date(2024, 6, 30)
    ]
    rows = quick_sale_model(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_quick_sale_model_meets_holdout_auc_threshold(spark, medium_data):
    rows = quick_sale_model(spark, medium_data).collect()
    positive_scores, negative_scores = (
        [row.probability for row in rows if row.sold_quickly == label]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= 0.7


def test_holdout_labels_do_not_leak_into_quick_sale_model(spark, small_data, tmp_path):
    listing_dates = first_listing_dates(small_data)
    all_sales = read_rows(small_data, "stored_fact_sales")
    sales = [
        s
        for s in all_sales
        if listing_dates.get(s["property_id"], date.min).year < 2024
    ]
    original, altered = (
        quick_sale_model(spark, dataset_dir).drop("sold_quickly").collect()
        for dataset_dir in (
            small_data,
            write_dataset_with_sales(small_data, tmp_path, sales),
        )
    )
    assert_same_rows(altered, original, rel=1e-6)


def test_assigns_segment_to_every_broker_with_sales(spark, data_dir):
    all_sales = read_rows(data_dir, "stored_fact_sales")
    valid_sales = [
        s for s in all_sales if s["broker_id"] is not None and amount(s["sale_price"])
    ]
    expected = [
        (
            broker_id,
            len(sales),
            fmean(log(amount(sale["sale_price"])) for sale in sales),
        )
        for broker_id, sales in group_by(
            valid_sales, lambda sale: sale["broker_id"]
        ).items()
    ]
    rows = broker_segments(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.segment for row in rows} <= set(range(5))


def test_segments_explain_most_of_the_variance(spark, medium_data):
    rows = broker_segments(spark, medium_data).collect()
    features = np.array([(log(row.sale_count), row.mean_log_price) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [
        features[[row.segment == segment for row in rows]] for segment in range(5)
    ]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.35 * (features**2).sum()
    )


def monthly_counts(data_dir):
    return Counter(
        (s["city"], s["day"].isoformat()[:7])
        for s in listed_sales(data_dir)
        if s["city"] is not None
    )


def test_forecasts_three_months_for_every_city_in_training_data(spark, data_dir):
    counts = monthly_counts(data_dir)
    cities = {city for city, month in counts if "2023-01" <= month <= "2024-09"}
    expected = [
        (city, month, counts[city, month])
        for city in cities
        for month in ("2024-10", "2024-11", "2024-12")
    ]
    rows = city_sales_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(isfinite(row.forecast_sales) and row.forecast_sales >= 0 for row in rows)


def test_forecast_outperforms_previous_quarter_mean(spark, medium_data):
    counts = monthly_counts(medium_data)
    rows = city_sales_forecast(spark, medium_data).collect()
    baseline_error = sum(
        abs(row.actual_sales - fmean(counts[row.city, f"2024-0{m}"] for m in (7, 8, 9)))
        for row in rows
    )
    assert (
        sum(abs(row.actual_sales - row.forecast_sales) for row in rows)
        <= 0.75 * baseline_error
    )


def test_holdout_sales_do_not_leak_into_forecast(spark, small_data, tmp_path):
    training_sales = [
        s
        for s in read_rows(small_data, "stored_fact_sales")
        if (day(s["sale_date"]) or date.min) < CUTOFF
    ]
    original, altered = (
        city_sales_forecast(spark, dataset_dir).drop("actual_sales").collect()
        for dataset_dir in (
            small_data,
            write_dataset_with_sales(small_data, tmp_path, training_sales),
        )
    )
    assert_same_rows(altered, original)
