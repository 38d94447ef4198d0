"""Unicode lookup tables for letter detection, lowercasing and script classification."""

import sys
import unicodedata
from functools import cache

import numpy as np

# The main Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
}

# Script id 0 is reserved for non-letters, and 1 for letters outside the ranges above.
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables mapping each code point to its lowercase (0 unless a letter or mark) and script id."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )
    lowercase = np.zeros(len(is_letter), np.uint32)
    lowercase[is_letter] = [
        ord(chr(code).lower()[0]) for code in np.flatnonzero(is_letter).tolist()
    ]
    marks = [
        code for code in range(0x10000) if unicodedata.category(chr(code))[0] == "M"
    ]
    lowercase[marks] = marks

    script_ids = np.ones(len(is_letter), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return lowercase, script_ids * is_letter
