"""Tests for scalar SQL expressions and statistical distributions."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import CommonsMath
from traitlens.functions import text, values
from traitlens.functions.distributions import f_tail, t_critical, t_two_sided
from traitlens.functions.sql import literal, alias_all, is_in


def evaluate(spark, expression):
    return spark.range(1).selectExpr(expression).first()[0]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1))
)
def test_sql_literals_round_trip(spark, constants):
    constants += [
        "it's \\ '' \\u0041 %_",
        "${spark.app.name}",
        0.1 + 0.2,
        5e-324,
        -math.inf,
        None,
    ]
    columns = {f"c`{i}.": literal(value) for i, value in enumerate(constants)}

    row = spark.range(1).selectExpr(*alias_all(columns)).first()

    assert row.asDict() == dict(zip(columns, constants, strict=True))


@pytest.mark.parametrize(
    ("written", "words"),
    [
        ("I don't LOVE it’s", ["i", "don't", "love", "it’s"]),
        (
            "3.14 1,000 re-do U.S.A. a..b",
            ["3.14", "1", "000", "re", "do", "u.s.a", "a", "b"],
        ),
        ("one\r\ntwo\tthree four😀'five'", ["one", "two", "three", "four", "five"]),
        ("CAFÉ CAFÉ ЖУК x² a_b", ["café", "café", "жук", "x²", "a_b"]),
        ("?! ...", []),
    ],
)
def test_word_tokenization(spark, written, words):
    assert evaluate(spark, text.words(literal(written))) == words


def test_word_tokenization_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, text.words("'I É'")) == ["i", "é"]
    finally:
        locale_class.setDefault(original_locale)


def test_long_dot_separated_string_is_one_word(spark):
    (word,) = evaluate(spark, text.words("repeat('a.', 200000)"))
    assert len(word) == 399_999


@pytest.mark.parametrize(
    ("written", "lines"),
    [
        ("", []),
        ("\n", [""]),
        ("a\r\n\r\n", ["a", ""]),
        ("a\rb\n\nc", ["a", "b", "", "c"]),
        ("a b\x85\x0c", ["a b\x85\x0c"]),
    ],
)
def test_split_lines(spark, written, lines):
    assert evaluate(spark, text.split_lines(literal(written))) == lines


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.id_from_path("'a.txt/V5.txt.txt'"), "V5.txt"),
        (text.id_from_path("'V5.TXT'"), "V5.TXT"),
        (text.id_from_path("'a/V5_txt'"), "V5_txt"),
        (text.concat_with_na("'V8'", "NULL", "2"), "V8_NA_2"),
        (values.finite_or_null("double('nan')"), None),
        (values.finite_or_null("-1e308D"), -1e308),
        (values.share_of_total("1", "3"), 0.25),
        (values.share_of_total("0", "0"), 0.0),
        (values.encode_binary("'Male '", "Male"), 1),
        (values.encode_binary("NULL", "Male"), None),
        (values.replace_where("'b'", ["a", "b"], "c"), "c"),
        (values.count_missing([]), 0),
        (values.assign_fold("'é'", 5), 235179326 % 5),
        (values.utc_day("timestamp_micros(-1)"), date(1969, 12, 31)),
        (is_in("1", []), False),
    ],
)
def test_expressions(spark, cluster_like, expression, expected):
    assert evaluate(spark, expression) == expected


@pytest.mark.parametrize("df", [1, 2, 3, 17, 400, 2500, 80_000])
def test_distributions_match_commons_math(spark, df):
    commons = CommonsMath(spark)
    for t in (0.01, 0.7, 1.0, 1.7, 2.5, 9.0, 30.0):
        assert t_two_sided(-t, df) == pytest.approx(
            commons.t_two_sided(t, df), rel=1e-8, abs=0
        )
        for df_model in (2, 13):
            expected = commons.f_tail(t, df_model, df)
            assert f_tail(t, df_model, df) == pytest.approx(expected, rel=1e-8, abs=0)
    assert t_critical(0.95, df) == pytest.approx(
        commons.t_quantile(0.975, df), rel=1e-9
    )


def test_t_distribution_converges_to_normal_for_large_samples():
    for t in (0.5, 1.96, 6.0):
        assert t_two_sided(t, 10**10) == pytest.approx(
            math.erfc(t / 2**0.5), rel=1e-5, abs=0
        )
    assert t_critical(0.95, 10**10) == pytest.approx(1.959964, abs=1e-6)


def test_extreme_t_values_and_invalid_confidence_level():
    assert [t_two_sided(t, 5000) for t in (0, 1e-200, 41, 1e200)] == [1, 1, 0, 0]
    with pytest.raises(ValueError, match="between 0 and 1"):
        t_critical(95, 10)
