"""Edge-case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from tabulark.functions import (
    binning,
    coding,
    columns,
    numeric,
    parsing,
    splits,
    text,
    vectors,
)
from tabulark.runtime import literal_table
from tests.support import to_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on column ``x`` maps each input as expected."""

    def assert_results(expression, data_type: str, cases: dict) -> None:
        df = literal_table(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(to_tuples(df.select("x", expression.alias("result")))) == cases

    return assert_results


def test_number_parsing_is_strict(check):
    invalid_cases = dict.fromkeys(
        ["1d", "NaN", "Infinity", "1e999", "12,500", "1_000", "", ".", " 1"]
    )
    check(
        parsing.parse_number("x"),
        "string",
        {"2.5e4": 25e3, "-.5": -0.5, "+5.": 5.0, **invalid_cases},
    )
    check(
        parsing.parse_integer("x", "int"),
        "string",
        {"007": 7, "7.0": None, "2147483648": None},
    )
    check(
        parsing.parse_integer_valued("x"),
        "string",
        {"1.2E1": 12, "12.0": 12, "12.5": None},
    )


def test_parse_date_requires_valid_zero_padded_dates(check):
    invalid_cases = dict.fromkeys(
        ["29.02.2021", "1.2.2021", "2021-02-01", "01.13.2021", "01.01.0000"]
    )
    check(
        parsing.parse_date("x"),
        "string",
        {"29.02.2020": date(2020, 2, 29), **invalid_cases},
    )


def test_clip_preserves_nulls(check):
    check(
        numeric.clip("x", 0.0, 20.0),
        "double",
        {-1.0: 0.0, 5.5: 5.5, 21.0: 20.0, None: None},
    )


def test_money_and_weight_use_decimal_rounding(check):
    check(
        numeric.round_to_cents("x"),
        "double",
        {1.005: Decimal("1.01"), -2.675: Decimal("-2.68")},
    )
    check(numeric.to_grams("x"), "double", {1.0005: 1001, 0.0004: 0})
    check(numeric.ceil_div("x", lit(250)), "bigint", {1750: 7, 1751: 8, 0: 0, -251: -1})


def test_percentages_round_half_to_even(check):
    check(
        numeric.format_percent("x", lit(800)),
        "bigint",
        {1: "0.12%", 3: "0.38%", 660: "82.50%"},
    )


def test_bins_are_closed_on_one_side(check):
    bands = {10: None, 20: "(10,20]", 21: "(20,inf)"}
    check(binning.band("x", [10, 20, math.inf]), "int", bands)
    check(
        binning.EqualWidthBins(0, 10, 5).index("x"),
        "int",
        {0: 0, 2: 1, 10: 4, None: None},
    )
    check(
        binning.EqualWidthBins(0, 10, 5, "right").index("x"),
        "int",
        {0: 0, 2: 0, 3: 1, 10: 4},
    )
    assert binning.EqualWidthBins(0, 10, 2, "right").intervals() == [
        (0, -0.01, 5),
        (1, 5, 10),
    ]


def test_encoding_requires_exact_match(check):
    check(
        coding.replace_values("x", {"a b": "a-b"}),
        "string",
        {"a b": "a-b", "A b": "A b"},
    )
    check(coding.indicator("x"), "string", {"yes": 1, "Yes": 0, None: 0})
    mapping = {f"wörd{i}": f"lemma{i}" for i in range(500)}
    check(
        coding.lookup_text("x", mapping),
        "string",
        {**mapping, "other": None, None: None},
    )


def test_differs_or_null_treats_null_as_different(check):
    check(
        columns.differs_or_null("x", lit("a")),
        "string",
        {"a": False, "b": True, None: True},
    )


def test_temporal_split_is_chronological(check):
    expected_splits = {2: None, 3: "train", 32: "train", 33: "validation", 34: "score"}
    check(splits.temporal_split("x", 3, 33), "int", expected_splits)


def test_clean_words_strips_symbols_before_urls_by_default(check):
    review = "I didn't like https://foo.example/bar, café_1 ÇA"
    check(
        text.clean_words("x"),
        "string",
        {review: "not like foo example bar ça".split(), None: []},
    )
    check(
        text.clean_words("x", urls_first=True),
        "string",
        {review: ["not", "like", "ça"]},
    )


def test_ngrams_overlap_and_require_enough_tokens(check):
    expected_ngrams = {
        "a b a b": ["a b", "b a", "a b", "a b a", "b a b"],
        "a": [],
        "": [],
    }
    check(text.ngram_range(text.words("x"), [2, 3]), "string", expected_ngrams)


def test_vector_entries_supports_sparse_and_dense_vectors(spark):
    sparse = vectors.sparse_vector(9, lit([2, 7]), lit([0.1, -3.0]))
    dense = array_to_vector(lit([4.0, 5.0]))
    actual = (
        spark.range(1).select(*map(vectors.vector_entries, (sparse, dense))).first()
    )
    assert list(actual) == [[(2, 0.1), (7, -3.0)], [(0, 4.0), (1, 5.0)]]


def test_column_names_support_special_characters(spark):
    name = " Billing `Amount` (Rs.)"
    df = spark.range(1).toDF(name)
    assert df.filter(~columns.any_null([name])).select(
        columns.column(name)
    ).columns == [name]
