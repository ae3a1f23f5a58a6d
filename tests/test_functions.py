from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.rows import to_multiset, create_df
from tillhouse.functions import calendar, json_values, prices
from tillhouse.functions.file_names import parse_partition_date
from tillhouse.functions.money import cents


def test_cents_matches_decimal_half_up_rounding(spark):
    rng = Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.1 + 0.2,
        0.004999,
        -0.0,
        123456789012345.67,
        99999999999.995,
    ]
    amounts += [rng.randint(-(10**9), 10**9) / 1000 for _ in range(3000)]
    expected = [
        int((Decimal(repr(a)) * 100).to_integral_value(ROUND_HALF_UP)) for a in amounts
    ]
    cases = [*zip(amounts, expected), (None, None)]

    df = create_df(spark, "amount double", cases)

    assert to_multiset(df.withColumn("cents", cents("amount"))) == to_multiset(cases)


def test_sale_flag_and_discount(spark):
    cases = [
        (100.0, 80.0, True, 20.0),
        (0.0, 0.0, False, 0.0),
        (40.0, 50.0, False, -25.0),
        (20.0, None, None, None),
        (None, 5.5, None, 0.0),
    ]
    df = create_df(spark, "regular_price double, sale_price double", cases)

    assert to_multiset(
        df.select("*", prices.on_sale(), prices.discount_pct())
    ) == to_multiset(cases)


def test_calendar_functions_use_utc_for_pre_epoch_timestamps(spark):
    df = create_df(
        spark, "ts timestamp", [(datetime(1969, 12, 28, 23, 59, 59, 5, timezone.utc),)]
    )
    utc_date = calendar.utc_date("ts")
    date_parts_df = df.select(
        utc_date,
        calendar.utc_hour("ts"),
        calendar.hour_start("ts"),
        calendar.week_start(utc_date),
    )

    hour_start = datetime(1969, 12, 28, 23, tzinfo=timezone.utc)
    assert to_multiset(date_parts_df) == to_multiset(
        [(date(1969, 12, 28), 23, hour_start, date(1969, 12, 22))]
    )


def test_json_numbers_are_cast_or_null_when_invalid(spark):
    cases = [
        ("12", 12, 12.0),
        ('" -012 "', -12, -12.0),
        ('1, "v": 2', 2, 2.0),
        ("12.7", None, 12.7),
        ('"12.7"', None, 12.7),
        ("1.5e20", None, 1.5e20),
        ("9223372036854775807", 2**63 - 1, 2.0**63),
        ("9223372036854775808", None, 2.0**63),
        *(
            (text, None, None)
            for text in ('""', '"1E5"', '"12\\n"', '"$5"', '"5d"', '"Infinity"')
        ),
        *((text, None, None) for text in ("1e999", "true", "null", "[1]", '{"a": 1}')),
    ]
    df = create_df(spark, "value string", cases).withColumn(
        "text", F.format_string('{"v": %s}', "value")
    )
    typed_df = json_values.parse_objects(df, "text").select(
        "value",
        json_values.get_integer("v").alias("whole"),
        json_values.number("v").alias("any"),
    )

    assert to_multiset(typed_df) == to_multiset(cases)


def test_is_object_requires_single_complete_json_object(spark):
    # Synthetic examples of the malformed JSON left by truncated or duplicated writes.
    malformed = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {}', '{"a": 1}]', '{"a":']
    malformed += ["[{}]", "", None]
    cases = [
        ("{}", True),
        (' \t{"a": [1]}\r', True),
        *((text, False) for text in malformed),
    ]
    parsed_df = json_values.parse_objects(
        create_df(spark, "text string", cases), "text"
    )

    assert to_multiset(
        parsed_df.select("text", json_values.is_object())
    ) == to_multiset(cases)


@pytest.mark.parametrize(
    "folder", ["dt=2025-02-30", "dt=2025-1-3", "dt=2025-01-023", "manual"]
)
def test_partition_date_is_null_when_missing_or_invalid(spark, folder):
    paths_df = create_df(
        spark, "path string", [(f"a/{folder}/p_2025-01-02",), ("dt=2025-01-02/p",)]
    )

    assert to_multiset(paths_df.select(parse_partition_date("path"))) == to_multiset(
        [(None,), (date(2025, 1, 2),)]
    )
