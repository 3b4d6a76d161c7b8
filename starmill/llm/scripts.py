"""Unicode script detection, word segmentation and character n-gram features for batches of texts."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import counts_to_offsets, flatten_bytes, pad_with_spaces

# Unicode blocks for each script, as inclusive code point ranges. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ids start at 1; 0 is reserved for non-letters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1
_COMBINING_MARK = 255

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS


@cache
def character_table() -> np.ndarray:
    """Build a lookup table indexed by code point.

    Letters and marks store their script id in the top byte and their lowercase code point in the lower
    bytes. All other entries are 0.
    """
    entries = {
        code_point: (OTHER_SCRIPT if category == "L" else _COMBINING_MARK) << 24
        | ord(chr(code_point).lower()[0])
        for code_point in range(sys.maxunicode // 4)
        if (category := unicodedata.category(chr(code_point))[0]) in "LM"
    }
    table = np.zeros(max(entries) + 2, np.uint32)
    table[list(entries)] = list(entries.values())
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            block = table[first : last + 1]
            np.putmask(
                block, block >> 24 == OTHER_SCRIPT, block & 0xFFFFFF | script << 24
            )
    return table


class Letters:
    """Texts segmented into words, each a run of same-script letters. Combining marks attach to the preceding letter.

    The per-word arrays are `text_of` (text index), `script`, `length` and `start` (offset within the text).
    Lengths and offsets are in code points.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        texts = pad_with_spaces(texts)
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        entries = table.take(code_points, mode="clip")
        script = (entries >> 24).astype(np.uint8)
        if (is_mark := script == _COMBINING_MARK).any():
            script = script[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script))))
            ]
        self._is_letter = script != 0
        self._symbols = entries * self._is_letter

        run_starts = np.flatnonzero(script[1:] != script[:-1]) + 1
        word_runs = np.flatnonzero(script[run_starts])
        text_bounds = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        self.word_counts = np.diff(np.searchsorted(run_starts[word_runs], text_bounds))
        self.text_of = np.repeat(np.arange(len(texts)), self.word_counts)
        self.script = script[run_starts[word_runs]]
        self.length = run_starts[word_runs + 1] - run_starts[word_runs]
        self.start = run_starts[word_runs] - text_bounds[self.text_of] - 1

    def features(self) -> np.ndarray:
        """Return a (3, n) array of hashes: each letter's unigram, the bigram ending at it, and the trigram centred on it."""
        unigrams = self._symbols[1:-1] * 0x9E3779B1
        bigrams = (unigrams ^ self._symbols[:-2]) * 0x85EBCA6B
        trigrams = (bigrams ^ self._symbols[2:]) * 0xC2B2AE35
        letter_indices = np.flatnonzero(self._is_letter[1:-1])
        return np.stack(
            [
                hashes[letter_indices] >> 32 - FEATURE_BITS
                for hashes in (unigrams, bigrams, trigrams)
            ],
            dtype=np.intp,
        )
