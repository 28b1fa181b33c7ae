"""Test column functions on literal inputs and against Python's exact arithmetic.

All names, addresses and national IDs are fictitious.
"""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartera.cards.adjustment import ADJUSTMENT_BANDS
from cartera.clinic.terms import AFTER_HOURS_BANDS
from cartera.functions import amounts, dates, formats, text
from cartera.functions.columns import sql_string
from cartera.sources.inputs import read_table
from cartera.sources.literals import literal_rows
from tests.support import at, explain_plan, collect_values

few_examples = settings(max_examples=15, deadline=None, database=None)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(expression, schema, *rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return collect_values(
            literal_rows(spark, tuples, schema).select(expression.alias("v")), "v"
        )

    return run


def round_half_up(value: Decimal) -> int:
    return int(value.quantize(1, ROUND_HALF_UP))


def test_concat_ignore_nulls_returns_null_only_for_empty_result(evaluate):
    rows = ("a", None), (None, None), ("", None)
    assert evaluate(
        text.concat_ignore_nulls("x", "y"), "x STRING, y STRING", *rows
    ) == ["a", None, None]


def test_format_money_handles_rounding_sign_and_overflow(evaluate):
    values = [
        *map(Decimal, ["4321.5", "0", "-12", "-0.4", "999999999.5", "-999999999"]),
        None,
    ]
    assert evaluate(formats.format_money("x", 9), "x DECIMAL(12, 1)", *values) == [
        "       $4.322",
        "           $0",
        "         -$12",
        "           $0",
        "#############",
        "-$999.999.999",
        None,
    ]


def test_format_prefixed_money_keeps_currency_symbol_for_null(evaluate):
    formatted = evaluate(
        formats.format_prefixed_money("x", 8), "x BIGINT", 4_321, -(2**63), None
    )
    assert formatted == ["$      4.321", "$###########", "$"]


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        ({"zero_padded": True}, [" 07.654.321-K", "-00.000.012-"]),
        ({}, ["  7.654.321-K", "        -12-"]),
        ({"trimmed": True}, ["7.654.321-K", "-12-"]),
    ],
)
def test_national_id_styles(evaluate, style, expected):
    rows = (7_654_321, "K"), (-12, None)
    schema = "x BIGINT, check_digit STRING"
    assert evaluate(formats.national_id("x", **style), schema, *rows) == expected


@few_examples
@given(st.lists(st.integers(-(10**10), 10**10), min_size=1), st.integers(1, 10))
def test_digit_grouping_matches_python(evaluate, numbers, digits):
    mask = formats.NumberMask(digits, separator="'")
    width = len(f"{-(10**digits - 1):,}")
    expected = [
        (
            f"{number:,}".replace(",", "'").rjust(width)
            if abs(number) < 10**digits
            else "#" * width
        )
        for number in numbers
    ]
    assert evaluate(mask.format("x"), "x BIGINT", *numbers) == expected


@few_examples
@given(
    st.lists(st.integers(-(10**17), 10**17), min_size=1), st.decimals(-1, 1, places=3)
)
def test_apply_uplift_matches_python_decimal(evaluate, numbers, rate):
    expected = [round_half_up(number * (1 + rate)) for number in numbers]
    assert evaluate(amounts.apply_uplift("x", rate), "x BIGINT", *numbers) == expected


def test_apply_uplift_treats_float_rate_as_exact_decimal(evaluate):
    assert evaluate(amounts.apply_uplift("x", 0.15), "x BIGINT", 50, -50, None) == [
        58,
        -58,
        None,
    ]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            AFTER_HOURS_BANDS,
            {
                14_999: 14_999,
                15_000: 17_250,
                25_000: 28_750,
                25_001: 30_001,
                None: None,
            },
        ),
        (ADJUSTMENT_BANDS, {200_000: 210_000, 300_000: 315_000, 300_001: 321_001}),
        (ADJUSTMENT_BANDS, {199_999: 199_999, 500_000: 535_000, 500_001: 500_001}),
        ((), {7: 7}),
    ],
)
def test_band_bounds_are_inclusive(evaluate, bands, expected):
    uplifted = evaluate(amounts.apply_tiered_uplift("x", bands), "x BIGINT", *expected)
    assert uplifted == list(expected.values())


def test_exact_mean_just_below_half_rounds_down(spark):
    ones_and_zeros = spark.range(200_001).select((col("id") % 2).alias("x"))
    assert ones_and_zeros.agg(F.round(amounts.exact_mean("x"))).first()[0] == 0


def test_full_name_keeps_separators_for_null_parts(evaluate):
    schema = "given_name STRING, surname STRING, second_surname STRING"
    names = evaluate(
        text.full_name(), schema, ("Ana", "Soto", None), (None, None, None)
    )
    assert names == ["Ana Soto ", "  "]


def test_title_case_treats_non_alphanumerics_as_word_boundaries(evaluate):
    texts = "av. o'higgins-SUR 3B (ñuñoa)", " a_b\nc ", "", None
    expected = ["Av. O'Higgins-Sur 3b (Ñuñoa)", " A_B\nC ", "", None]
    assert evaluate(text.title_case("x"), "x STRING", *texts) == expected


@pytest.mark.parametrize(
    "value", ["o'dalvo", "\\'; --", "${spark.app.name}", "100%_\n", ""]
)
def test_sql_string_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {sql_string(value)}").first()[0] == value


def test_dates_are_formatted_with_given_month_names(evaluate):
    schema_and_rows = "x TIMESTAMP_NTZ", at("2024-08-05 23:59:59"), None
    assert evaluate(formats.format_named_month_date("x", ". "), *schema_and_rows) == [
        "05. ago. 2024",
        None,
    ]
    assert (
        evaluate(
            formats.format_named_month_date("x", "/", "JFMAMJJASOND"), *schema_and_rows
        )[0]
        == "05/A/2024"
    )
    assert evaluate(formats.format_numeric_date("x"), *schema_and_rows) == [
        "05-08-2024",
        None,
    ]


def test_months_between_is_whole_number_for_month_ends(evaluate):
    end_dates = "2024-03-31", "2024-03-30", "2024-03-29 18:00", "2024-03-30 12:00"
    rows = [(at(end), at("2024-02-29")) for end in end_dates]
    months = evaluate(
        dates.months_between("a", "b"), "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", *rows
    )
    assert months == pytest.approx([1, 1 + 1 / 31, 1, 1 + 1.5 / 31])


def test_age_ignores_time_of_day_and_truncates_toward_zero(evaluate):
    birth_dates = map(
        at, ["2024-02-29", "2000-02-28 23:00", "2000-03-01", "2025-12-01", "2026-06-01"]
    )
    ages = evaluate(
        dates.age_years("x", at("2025-02-28")), "x TIMESTAMP_NTZ", *birth_dates, None
    )
    assert ages == [1, 25, 24, 0, -1, None]


def test_days_between_ignores_dst_transition(evaluate):
    row = at("2025-09-07 12:00"), at("2025-09-06 12:00")
    assert evaluate(
        dates.days_between("a", "b"), "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", row
    ) == [1]


def test_parse_day_month_year_returns_null_for_invalid_dates(evaluate):
    texts = (
        " 7-1-2025 ",
        "29-02-2024",
        "29-02-2025",
        "2025-03-04",
        "7-10-25",
        "1-1-0000",
        None,
    )
    parsed = evaluate(dates.parse_day_month_year("x"), "x STRING", *texts)
    assert parsed == [date(2025, 1, 7), date(2024, 2, 29), None, None, None, None, None]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        dates.timestamp_ntz_literal(datetime.now(UTC))


def test_year_filter_is_pushed_down_to_scan(spark, sample_folder):
    filtered_df = read_table(spark, sample_folder, "voucher").filter(
        dates.in_year("issued_at", 2025)
    )
    assert "LessThan(issued_at,2026-01-01T00:00)" in explain_plan(filtered_df)
