"""Language-independent text statistics."""

import numpy as np
import pyarrow as pa

from hotfire.llm import arrays
from hotfire.llm.text import (
    LETTERS_AND_DIGITS,
    WHITE_SPACE,
    Texts,
    byte_table,
    sequence_hashes,
)

_PROSE_PUNCTUATION = b".,;:?'\"()-"
_SENTENCE_ENDS = b".!?\"'"
_BYTE_KINDS = {
    "upper_case_share": byte_table(lambda byte: bytes([byte]).isupper()),
    "digit_share": byte_table(lambda byte: bytes([byte]).isdigit()),
    "white_space_share": byte_table(lambda byte: byte in WHITE_SPACE),
    "punctuation_share": byte_table(lambda byte: byte in _PROSE_PUNCTUATION),
    "symbol_share": byte_table(
        lambda byte: not LETTERS_AND_DIGITS[byte]
        and byte not in WHITE_SPACE + _PROSE_PUNCTUATION
    ),
    "non_ascii_share": byte_table(lambda byte: byte > 127),
}


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.reduce_rows(np.add, values, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's fraction of duplicate hashes and the relative frequency of its most common hash."""
    row_bits = len(offsets).bit_length()
    sizes = np.diff(offsets)
    runs = arrays.run_offsets(
        np.sort(
            arrays.offsets_to_row_indices(offsets).view(np.uint64) << 64 - row_bits
            | hashes >> row_bits
        )
    )
    row_run_offsets = np.searchsorted(runs, offsets)
    max_counts = arrays.reduce_rows(np.maximum, np.diff(runs), row_run_offsets)
    return (sizes - np.diff(row_run_offsets)) / np.maximum(
        sizes, 1
    ), max_counts / np.maximum(sizes, 1)


def text_statistics(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name.

    Nulls are treated as empty strings, and ratios with a zero denominator are 0.
    """
    texts = Texts.of(strings)
    words = texts.lowered().words()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    offsets = words.offsets

    bigram_counts = np.maximum(words.counts - 1, 0)
    bigram_starts = arrays.concat_ranges(offsets[:-1], bigram_counts)
    bigram_offsets = arrays.sizes_to_offsets(bigram_counts)
    line_bounds = np.unique(np.searchsorted(words.starts, texts.line_breaks()))
    line_offsets = np.searchsorted(line_bounds, offsets)
    line_ends = words.ends[line_bounds[1:] - 1]
    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, offsets)
    repeated_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        arrays.mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1], bigram_offsets
    )
    repeated_line_ratio, _ = _repetition_ratios(
        sequence_hashes(hashes, line_bounds[:-1], line_bounds[1:]), line_offsets
    )
    is_alnum = texts.classes(LETTERS_AND_DIGITS)

    return {
        "n_bytes": np.diff(texts.offsets) - 1,
        "n_words": words.counts,
        "n_lines": np.diff(line_offsets),
        "words_per_line": _row_means(np.diff(line_bounds), line_offsets),
        "mean_word_length": _row_means(lengths, offsets),
        "longest_word": arrays.reduce_rows(np.maximum, lengths, offsets),
        "short_word_share": _row_means(lengths <= 3, offsets),
        "plain_start_share": _row_means(is_alnum[words.starts], offsets),
        "plain_end_share": _row_means(is_alnum[words.ends - 1], offsets),
        "closed_line_share": _row_means(
            np.isin(texts.data[line_ends - 1], list(_SENTENCE_ENDS)), line_offsets
        ),
        "stutter_share": _row_means(
            hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_offsets
        ),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_pair_share": repeated_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
        "repeated_line_share": repeated_line_ratio,
        **{
            name: _row_means(texts.classes(table), texts.offsets)
            for name, table in _BYTE_KINDS.items()
        },
    }
