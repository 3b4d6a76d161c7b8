from hashlib import md5
from uuid import UUID

from starmill.functions import keys, labels
from tests.support.compare import evaluate


def test_guid_is_md5_in_little_endian_layout(spark):
    codes = ["AA", "aa", "", "Å"]
    expected = [
        str(UUID(bytes_le=md5(code.encode()).digest())).upper() for code in codes
    ]
    assert evaluate(spark, keys.guid, [*codes, None]) == [*expected, None]
    assert expected[0] == "DFE2983B-6CFC-6AB0-89DC-B0D5C60A0206"


def test_date_key_accepts_invalid_dates_and_returns_null_on_overflow(spark):
    parts = [(2024, 13, 32), (2**31 - 1, 1, 1), (2024, None, 1)]
    assert evaluate(spark, keys.date_key, parts, "year int, month int, day int") == [
        20241332,
        None,
        None,
    ]


def test_composite_key_is_null_if_any_part_is_null(spark):
    actual = evaluate(
        spark,
        keys.composite_key,
        [("a", "b"), ("", ""), ("a", None)],
        "x string, y string",
    )
    assert actual == ["a_b", "_", None]


def test_band_upper_bounds_are_inclusive(spark):
    actual = evaluate(
        spark,
        lambda size: labels.band(size, {"few": 3, "many": 20}),
        [-1, 3, 4, 20, 21, None],
        "size int",
    )
    assert actual == ["few", "few", "many", "many", "Unknown", "Unknown"]


def test_unmapped_and_null_codes_use_default_label(spark):
    actual = evaluate(
        spark, lambda code: labels.decode(code, {"A": "first"}), ["A", "a", None]
    )
    assert actual == ["first", "Unknown", "Unknown"]
    actual = evaluate(
        spark, lambda code: labels.classify(code, {"vowel": "AE"}, "other"), ["E", None]
    )
    assert actual == ["vowel", "other"]
