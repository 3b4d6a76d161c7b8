import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.functions import company_names, fuzzy
from starmill.plans.manufacturers.names import (
    STOP_WORDS,
    CONCATENATED_SUFFIXES,
    KEYWORDS,
)
from tests.support import brute_force
from tests.support.compare import evaluate


def test_first_keyword_uses_list_order_as_priority(spark):
    cases = {
        "PIPER/CESSNA": "CESSNA",
        "BELLANCA": "BELL",
        "CAMPBELL": None,
        "ÉBELL": None,
        "X BELL_2": None,
        "X-BELL": "BELL",
        "MY BABY ACE": "BABY ACE",
        "": None,
        None: None,
    }
    assert evaluate(
        spark, lambda name: company_names.first_keyword(name, KEYWORDS), cases
    ) == list(cases.values())


def test_base_name_strips_legal_forms_before_punctuation(spark):
    cases = {
        "S.A. FOO CO.": "SA FOO",
        "FOOINC": "FOO",
        "FOOLLC INC": "FOOLLC",
        "THE COMPANY": "",
        "COCO CO-OP": "COCO OP",
        "AÉRO\u00a0\tCLUB": "AÉRO CLUB",
        "ÉCO": "ÉCO",
        None: None,
    }
    actual = evaluate(
        spark,
        lambda name: company_names.base_name(name, STOP_WORDS, CONCATENATED_SUFFIXES),
        cases,
    )
    assert actual == list(cases.values())


def test_token_sort_score_ignores_word_order(spark):
    cases = {
        ("OLD GEAR", "COLD GEAR"): 800 / 17,
        ("A B B", "B A B"): 100,
        ("ABCDE", "ABCDX"): 80,
        ("𝐀𝐁", "𝐀𝐂"): 50,
        ("A", None): None,
    }
    assert evaluate(
        spark, fuzzy.token_sort_score, cases, "a string, b string"
    ) == pytest.approx(list(cases.values()))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab é𝐀\0", max_size=90), st.text("ab é𝐀\0", max_size=90)),
        min_size=1,
    )
)
def test_common_subsequence_lengths_match_reference_implementation(pairs):
    actual = fuzzy.common_subsequence_lengths(*map(pa.array, zip(*pairs)))
    assert actual.to_pylist() == [
        brute_force.common_subsequence_length(*pair) for pair in pairs
    ]
