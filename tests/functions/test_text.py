from starmill.functions import text
from tests.support.compare import evaluate


def test_tail_number_adds_prefix_only_if_missing(spark):
    cases = {
        " n123ab ": "N123AB",
        "123": "N123",
        "N1": "N1",
        "": "N",
        None: None,
        "\t1": "N\t1",
        " " * 29 + "12": "N1",
    }
    assert evaluate(spark, text.tail_number, cases) == list(cases.values())


def test_truncation_counts_code_points_and_does_not_trim_again(spark):
    cases = {"  abcd": "abc", "ab cd": "ab ", "🛫🛬🛩✈": "🛫🛬🛩", "  ": "", None: None}
    assert evaluate(
        spark, lambda value: text.trim_and_truncate(value, 3), cases
    ) == list(cases.values())


def test_strips_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t a\u00a0 b \u00a0\n": "a\u00a0 b", "\u2003": "", None: None}
    assert evaluate(spark, text.strip_white_space, cases) == list(cases.values())
