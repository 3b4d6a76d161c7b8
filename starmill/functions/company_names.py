"""Keyword matching and normalization for upper-case company names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from starmill.functions import ColumnOrName

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def first_keyword(name: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the first keyword that matches a prefix or a whole word of the name, or null if none does.

    Priority follows the order of `keywords`, not the position of the match in the name.
    """
    pattern = (
        rf"(?=(\A{_alternation_pattern(keywords)}|{_whole_word_pattern(keywords)}))"
    )
    matches = regexp_extract_all(name, lit(pattern), 1)
    return get(array_intersect(lit(list(keywords)), matches), 0)


def find_whole_words(name: ColumnOrName, words: Sequence[str]) -> Column:
    """Return all whole-word matches of `words` in the name."""
    return regexp_extract_all(name, lit(_whole_word_pattern(words)), 0)


def base_name(
    name: ColumnOrName, stop_words: Sequence[str], legal_suffixes: Sequence[str]
) -> Column:
    """Remove stop words, a trailing legal suffix and punctuation from the name, and collapse whitespace.

    Punctuation is removed last, so a dotted form such as `S.A.` does not match a stop word and becomes `SA`.
    """
    patterns = (
        _whole_word_pattern(stop_words),
        rf"{_alternation_pattern(legal_suffixes)}\z",
        rf"(?U)[^{_WORD_CHARACTERS}\s]",
    )
    for pattern in patterns:
        name = regexp_replace(name, pattern, "")
    return trim(regexp_replace(name, r"(?U)\s+", " "))


def _alternation_pattern(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _whole_word_pattern(words: Sequence[str]) -> str:
    return f"(?<![{_WORD_CHARACTERS}]){_alternation_pattern(words)}(?![{_WORD_CHARACTERS}])"
