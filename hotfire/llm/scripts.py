"""Split text into words, defined as runs of letters from a single Unicode script."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hotfire.llm.arrays import sizes_to_offsets
from hotfire.llm.text import to_bytes_list

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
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
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and 1 for letters of any unlisted script.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class ScriptWords:
    """Words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    symbols: (
        np.ndarray
    )  # Lowercased code points of all texts; 0 for non-word characters
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray


class Alphabet:
    """Splits texts into words using lazily built lookup tables over all code points."""

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        is_letter = np.strings.isalpha(characters)
        is_word_char = is_letter.copy()
        is_word_char[
            [cp for cp in range(0x10000) if unicodedata.category(chr(cp))[0] == "M"]
        ] = True
        scripts = np.ones(len(characters), np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in blocks:
                scripts[first : last + 1] = script_id
        lower = np.where(is_word_char, characters.view(np.uint32), 0)
        for cp in np.flatnonzero(np.strings.isupper(characters) & is_word_char):
            lower[cp] = ord(chr(cp).lower()[0])
        return lower, scripts * is_word_char, is_letter

    def words(self, strings: pa.Array) -> ScriptWords:
        """Find runs of same-script letters and combining marks that contain at least one letter."""
        lower, script_lookup, is_letter = self._tables
        texts = [text.decode(errors="replace") for text in to_bytes_list(strings)]
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        code_points = np.frombuffer(
            " ".join(["", *texts, " "]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        scripts = script_lookup[code_points]
        bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        runs = np.flatnonzero(scripts[bounds])
        if not is_letter[code_points[bounds[runs]]].all():
            runs = np.flatnonzero(
                np.logical_or.reduceat(is_letter[code_points], bounds)
            )
        starts = bounds[runs]
        offsets = np.searchsorted(starts, text_starts)
        return ScriptWords(
            lower[code_points],
            text_starts,
            starts,
            bounds[runs + 1],
            scripts[starts],
            offsets,
        )
