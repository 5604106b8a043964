"""Check reports against hand-calculated results on a small warehouse. All companies and locations are fictional."""

from datetime import date, datetime

import pytest

from dimkit.model import OPEN_END_DATE
from dimkit.plans import discover_plans
from tests.support import assert_same_rows, write_dataset

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

# B1 moves from Elm to Yew in March. P1 is reassigned from B1 to B2 in February, when its asking price doubles.
BROKERS = [
    (1, "B1", "Ana", "Elm", JANUARY, MARCH, "N"),
    (2, "B1", "Ana", "Yew", MARCH, OPEN_END_DATE, "Y"),
    (3, "B2", "Bo", "Oak", JANUARY, OPEN_END_DATE, "Y"),
]
PROPERTIES = [
    (11, "P1", "B1", "Flat", "2", "Ash", "100", "01-01-2024", JANUARY, FEBRUARY, "N"),
    (
        12,
        "P1",
        "B2",
        "Flat",
        "2",
        "Ash",
        "200",
        "01-02-2024",
        FEBRUARY,
        OPEN_END_DATE,
        "Y",
    ),
    (
        13,
        "P2",
        "B1",
        "Flat",
        "2",
        "Ash",
        "1,000",
        "11-02-2024",
        JANUARY,
        OPEN_END_DATE,
        "Y",
    ),
    (
        14,
        "P3",
        "B9",
        "Loft",
        "3",
        "Birch",
        "ask",
        "01-12-2024",
        MARCH,
        OPEN_END_DATE,
        "Y",
    ),
]
SALES = [
    ("T1", "P1", "B1", "31/01/2024", "150", "7"),
    ("T2", "P1", "B2", "01/02/2024", "100", "5"),
    ("T3", "P1", "B2", "11/02/2024", "400", "20"),
    ("T4", "P2", "B1", "05/02/2024", "1,500", "75"),
    ("T5", None, None, "30/02/2024", "n/a", "1"),
]

EXPECTED_RESULTS = {
    "star_sql_city_month": [
        ("2024-01", "Ash", "Flat", 1, 150, 7, 150.0, 1),
        ("2024-02", "Ash", "Flat", 3, 2000, 100, 2000 / 3, 2),
        ("unknown", None, None, 1, 0, 1, None, 0),
    ],
    "top_brokers_per_city": [
        ("Ash", 2024, 1, "B1", 1650, 2),
        ("Ash", 2024, 2, "B2", 500, 2),
    ],
    "company_broker_rollup": [
        ("broker", "Yew", "B1", 2, 2, 1650),
        ("broker", "Oak", "B2", 2, 1, 500),
        ("broker", None, None, 1, 0, 0),
        ("company", "Yew", None, 2, 2, 1650),
        ("company", "Oak", None, 2, 1, 500),
        ("company", None, None, 1, 0, 0),
        ("total", None, None, 5, 2, 2150),
    ],
    "company_market_share": [
        ("2024-01", "Elm", 150, 1.0, None),
        ("2024-02", "Elm", 1500, 0.75, 1.0),
        ("2024-02", "Oak", 500, 0.25, None),
    ],
    "broker_attribution_drift": [("B1", 1500, 1650, 0, 1), ("B2", 650, 500, 1, 0)],
    "sale_to_asking_ratio": [
        ("Ash", "2024-01", 1, 1.5, 1),
        ("Ash", "2024-02", 3, (0.5 + 2 + 1.5) / 3, 2),
    ],
    "repeat_sale_gains": [
        ("T2", "P1", FEBRUARY, 100, "T1", 1, -50, 2 / 3),
        ("T3", "P1", date(2024, 2, 11), 400, "T2", 10, 300, 4.0),
    ],
    "sale_price_quartiles": [("Ash", "Flat", "2", 4, 137.5, 275.0, 675.0)],
    "listing_time_to_sale": [
        ("P1", "Ash", FEBRUARY, FEBRUARY, True, 0),
        ("P2", "Ash", date(2024, 2, 11), None, False, 324),
        ("P3", "Birch", date(2024, 12, 1), None, False, 30),
    ],
    "listing_comparable_sales": [
        ("P1", 0, None, None, 200, None),
        ("P2", 2, "T2", 125.0, 1000, 8.0),
        ("P3", 0, None, None, None, None),
    ],
    "property_broker_timeline": [
        (11, 1, "P1", "B1", "Elm", JANUARY, FEBRUARY),
        (12, 3, "P1", "B2", "Oak", FEBRUARY, OPEN_END_DATE),
        (13, 1, "P2", "B1", "Elm", JANUARY, MARCH),
        (13, 2, "P2", "B1", "Yew", MARCH, OPEN_END_DATE),
        (14, None, "P3", "B9", None, MARCH, OPEN_END_DATE),
    ],
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    facts = [(*sale, datetime(2024, 6, 1)) for sale in SALES]
    dataset_dir = tmp_path_factory.mktemp("by hand")
    return write_dataset(
        dataset_dir,
        stored_dim_broker=BROKERS,
        stored_dim_property=PROPERTIES,
        stored_fact_sales=facts,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_calculated_result(spark, warehouse, name):
    assert_same_rows(
        discover_plans()[name](spark, warehouse).collect(), EXPECTED_RESULTS[name]
    )
