import pytest

from starmill.operators import checks
from tests.support.compare import collect_sorted_rows

UNIQUE_CHECK = checks.unique("child", "id")
NOT_NULL_CHECK = checks.not_null("child", "id")
ACCEPTED_VALUES_CHECK = checks.accepted_values("child", "code", ["A", "it's"])
RELATIONSHIP_CHECK = checks.foreign_key_check("child", "code", "parent", "code")
POSITIVE_ID_CHECK = checks.rule("child", "positive", "id <= 0")


@pytest.fixture
def tables(spark):
    rows = [
        (1, "A"),
        (1, ""),
        (1, ""),
        (None, "a"),
        (None, None),
        (0, "it's"),
        (2, "A"),
    ]
    return {
        "child": spark.createDataFrame(rows, "id int, code string"),
        "parent": spark.createDataFrame(
            [("A",), ("A",), ("a",), ("unused",), (None,)], "code string"
        ),
    }


def test_counts_violations_for_each_check_type(tables):
    report = checks.run_checks(
        tables,
        [
            UNIQUE_CHECK,
            NOT_NULL_CHECK,
            ACCEPTED_VALUES_CHECK,
            RELATIONSHIP_CHECK,
            POSITIVE_ID_CHECK,
            checks.rule("parent", "never", "false"),
        ],
    )
    assert collect_sorted_rows(
        report, "check_name", "bad_rows", "bad_values", "violations", "passed"
    ) == [
        ("accepted_values", 3, 2, 2, False),
        ("never", 0, 0, 0, True),
        ("not_null", 2, 0, 2, False),
        ("positive", 1, 0, 1, False),
        ("relationships", 3, 2, 3, False),
        ("unique", 3, 1, 1, False),
    ]


def test_reports_violating_values(tables):
    violations = checks.find_violating_values(
        tables, [UNIQUE_CHECK, RELATIONSHIP_CHECK]
    )
    expected = [(None, "1", 3), ("parent", "", 2), ("parent", "it's", 1)]
    assert (
        collect_sorted_rows(violations, "parent_table", "value", "occurrences")
        == expected
    )


def test_flags_all_violations_per_row(tables):
    flagged_df = checks.flag_violations(
        tables,
        "child",
        {"key": [UNIQUE_CHECK, NOT_NULL_CHECK], "code": [RELATIONSHIP_CHECK]},
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, None, "key"),
        (None, "a", "key"),
        (0, "it's", "code"),
        (1, "", "code,key"),
        (1, "", "code,key"),
        (1, "A", "key"),
        (2, "A", ""),
    ]


def test_enforce_checks_raises_only_on_failure(tables):
    checks.enforce_checks(tables, [checks.rule("child", "small", "id > 2")])
    with pytest.raises(checks.ChecksFailed, match="unique on child.id: 1"):
        checks.enforce_checks(tables, [UNIQUE_CHECK])
