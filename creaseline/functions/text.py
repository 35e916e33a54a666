"""Text normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# Code points of the accented Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
# Letters with a stroke have no Unicode decomposition, so they are mapped explicitly.
_STROKED_LETTER_MAP = {"ø": "o", "đ": "d", "ł": "l", "ħ": "h"}


def _build_base_letter_map() -> dict[str, str]:
    letters = (chr(code_point) for block in _LATIN_BLOCKS for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {
        c: base for c, base in base_letters.items() if c.islower() and base != c
    } | _STROKED_LETTER_MAP


def strip_accents(text: Column) -> Column:
    """Replace accented Latin letters with their base letters. Expects lower-case text."""
    base_letters = _build_base_letter_map()
    without_marks = regexp_replace(text, r"[\u0300-\u036f]", "")
    return translate(
        without_marks, "".join(base_letters), "".join(base_letters.values())
    )
