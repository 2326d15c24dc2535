"""Convert texts to Unicode code points and map them to coarse character classes."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import lengths_to_offsets, utf8_bytes

# Classes up to and including MARK are word characters. Letters of caseless scripts count as lowercase.
LOWER, UPPER, MARK, DIGIT, SPACE, LINE_BREAK, PAUSE, PUNCTUATION, SYMBOL = range(9)
CLASS_COUNT = 9

_CLASS_BY_CHARACTER = {
    "\n": LINE_BREAK,
    **dict.fromkeys("\t\v\f\r", SPACE),
    **dict.fromkeys(".,;:。，、", PAUSE),
}
_CLASS_BY_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": PUNCTUATION,
}


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    return _CLASS_BY_CHARACTER.get(
        character,
        _CLASS_BY_CATEGORY.get(category, _CLASS_BY_CATEGORY.get(category[0], SYMBOL)),
    )


# All scripts are in the first four Unicode planes. Higher code points are clipped to the last entry, a SYMBOL.
_CLASS_BY_CODE_POINT = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x40000)], np.uint8
)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings as a ragged array of values and offsets."""
    concatenated = str(utf8_bytes(texts)[0], "utf-8")
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _CLASS_BY_CODE_POINT.take(code_points, mode="clip")
