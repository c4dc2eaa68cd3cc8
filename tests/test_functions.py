"""Tests for column expressions and date helpers."""

from datetime import date
from decimal import Decimal

import pytest

from auditframe.functions import periods, text, values
from tests.support import create_df


def evaluate_expression(spark, data_type, inputs, expression) -> list:
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [value for (value,) in df.select(expression).collect()]


def test_normalize_text_only_uppercases_and_trims_trailing_spaces(spark):
    normalized = evaluate_expression(
        spark, "string", ["łoś  ", " a", "a\t", "  ", None], text.normalize_text("x")
    )
    assert normalized == ["ŁOŚ", " A", "A\t", "", None]


def test_collation_ignores_case_but_not_accents(spark):
    matches = evaluate_expression(
        spark,
        "string",
        ["ŁOŚ ", "los", None],
        text.collate_case_insensitive("x") == "łoś",
    )
    assert matches == [True, False, None]


def test_names_are_quoted_up_to_128_characters(spark):
    quoted = evaluate_expression(
        spark, "string", ["a]b[", "", "ż" * 128, "x" * 129], text.quote_name("x")
    )
    assert quoted == ["[a]]b[]", "[]", f"[{'ż' * 128}]", None]


def test_splice_replaces_by_position(spark):
    drop_first_char = text.splice("x", 1, 1, "")
    assert evaluate_expression(spark, "string", [",a,b", ",", ""], drop_first_char) == [
        "a,b",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, "string", ["abc"], text.splice("x", 2, 9, "-")
    ) == ["a-"]
    assert evaluate_expression(
        spark, "string", ["abc"], text.splice("x", 0, 1, "-")
    ) == [None]


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {" 12,5 ": "12.50", "-0.01": "-0.01", "007": "7", "9" * 16: "9" * 16}
    invalid = [
        "1 250.00",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1.234",
        "9" * 17,
        "7\n",
        "٣",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], values.parse_amount("x")
    )
    assert parsed == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_period_helpers_handle_year_boundaries_and_leap_days(spark):
    dates = [date(2020, 1, 1), date(2020, 3, 31)]
    assert [periods.previous_period(day) for day in dates] == [201912, 202002]
    month_starts = evaluate_expression(
        spark, "date", dates, periods.previous_month_start("x")
    )
    assert month_starts == [date(2019, 12, 1), date(2020, 2, 1)]
    assert periods.period_bounds(202002) == (date(2020, 2, 1), date(2020, 2, 29))
    with pytest.raises(ValueError):
        periods.period_bounds(201913)


def test_is_in_periods_matches_whole_months(spark):
    dates = [
        date(2018, 12, 1),
        date(2019, 1, 31),
        date(2019, 2, 1),
        date(2019, 3, 31),
        None,
    ]
    matches = evaluate_expression(
        spark, "date", dates, periods.is_in_periods("x", [201903, 201812, 201901])
    )
    assert matches == [True, True, False, True, None]
    assert not any(
        evaluate_expression(spark, "date", dates, periods.is_in_periods("x", []))
    )


def test_is_in_periods_supports_many_periods_and_extreme_years(spark):
    dates = [date(2019, 1, 31), date(2019, 2, 1), None]
    for years in ([19, 2019, 9999], range(1, 3000)):
        is_january = periods.is_in_periods("x", (year * 100 + 1 for year in years))
        assert evaluate_expression(spark, "date", dates, is_january) == [
            True,
            False,
            None,
        ]


@pytest.mark.parametrize(
    "pattern, matches",
    [("201908", [True, False]), ("2019%", [True, True]), ("0201908", [False, False])],
)
def test_periods_match_like_patterns(spark, pattern, matches):
    assert (
        evaluate_expression(
            spark, "int", [201908, 201909], periods.period_like("x", pattern)
        )
        == matches
    )
