from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from dimkit.functions.dates import to_naive_utc, month_label, timestamp_literal
from dimkit.functions.parsing import (
    parse_amount,
    parse_bedrooms,
    parse_listing_date,
    parse_sale_date,
)
from dimkit.functions.text import fold_id, fold_name, is_blank
from dimkit.session import settings
from tests.odd_data import BAD_AMOUNTS, BAD_DATES, NBSP
from tests.support import create_dataframe


def evaluate(spark, column_fn, texts):
    return dict(
        create_dataframe(spark, "text string", [(text,) for text in texts])
        .select("text", column_fn("text"))
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_amount(spark, any_ansi_mode):
    expected = {
        "7,500,000": 7_500_000,
        "0": 0,
        "007": 7,
        ",1,,2,": 12,
        "999,999,999,999": 10**12 - 1,
    }
    expected |= dict.fromkeys(
        [*BAD_AMOUNTS, "5 ", "\t5", "0x10", "5.", "9" * 40, "0" * 13]
    )
    assert evaluate(spark, parse_amount, expected) == expected


def test_parse_bedrooms(spark, any_ansi_mode):
    expected = {
        "3": 3,
        "0": 0,
        "07": 7,
        "12": 12,
        **dict.fromkeys(["100", "3.0", "5+", " 3", "-1", "1,", "", None]),
    }
    assert evaluate(spark, parse_bedrooms, expected) == expected


def test_parse_sale_and_listing_dates(spark, any_ansi_mode):
    expected = {
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date(1, 1, 1),
        "31/12/9999": date(9999, 12, 31),
        **dict.fromkeys([*BAD_DATES, "01-02-2024", "00/01/2024", "01/01/0000"]),
        **dict.fromkeys(["1 /02/2024", "01/02/+024", "1T/02/2024"]),
    }
    assert evaluate(spark, parse_sale_date, expected) == expected
    assert evaluate(spark, parse_listing_date, ["05-11-2025", "05/11/2025"]) == {
        "05-11-2025": date(2025, 11, 5),
        "05/11/2025": None,
    }


def test_month_labels(spark):
    expected = {"31/12/2024": "2024-12", "01/03/0900": "0900-03", "soon": "unknown"}
    assert (
        evaluate(spark, lambda column: month_label(parse_sale_date(column)), expected)
        == expected
    )


def test_normalization_changes_only_spaces_and_ascii_letters(spark):
    accented = "\N{LATIN CAPITAL LETTER E WITH ACUTE}"
    names = {
        f"  {accented}VA   Orv\t ": f"{accented}va orv\t",
        f"A{NBSP}{NBSP}B": f"a{NBSP}{NBSP}b",
        "I  AM": "i am",
    }
    assert evaluate(spark, fold_name, names) == names
    ids = {" pr1 ": "PR1", f"p{accented.lower()}\t": f"P{accented.lower()}\t"}
    assert evaluate(spark, fold_id, ids) == ids
    assert evaluate(spark, is_blank, [None, "", "  ", "\t"]) == {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
    }


def test_timestamps_are_independent_of_session_time_zone(spark):
    noon_in_utc = datetime(2025, 9, 15, 14, tzinfo=timezone(timedelta(hours=2)))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        timestamp_df = (
            spark.range(1)
            .select(timestamp_literal(noon_in_utc).alias("at"))
            .select(col("at").cast("string"))
        )
        assert timestamp_df.first()[0] == "2025-09-15 12:00:00"
    assert abs(
        to_naive_utc().replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=1)
