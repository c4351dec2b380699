"""Identify the language of each text, and of each span in mixed-language texts.

A word's script determines its candidate languages, which are scored by naive Bayes over character features. The
Viterbi algorithm then labels all words of a text to maximize their total score, minus a penalty per language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from hotfire.llm import arrays
from hotfire.llm.corpus import (
    BATCH_BYTES,
    WorkerCached,
    sum_arrays,
    make_text_udf,
    with_struct_fields,
)
from hotfire.llm.scripts import SCRIPT_COUNT, Alphabet, ScriptWords
from hotfire.llm.text import text_slices
from hotfire.operators.frames import collect_at_most

UNDETERMINED = "und"
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_BYTES_PER_CHUNK = 1 << 18
# A language is considered to use a script if at least this fraction of its words is written in it.
_MIN_SCRIPT_FRACTION = 0.05
# Interpolation weight of the mean distribution over all languages, so that unseen features carry no evidence.
_SMOOTHING = 0.05
# Every letter is part of several features, which naive Bayes would count as independent evidence.
_EVIDENCE_WEIGHT = 0.5
_MAX_EVIDENCE_PER_WORD = 6.0
_SCRIPT_MISMATCH_SCORE = -1000.0


def _extract_features(words: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram and unigram features centred on each symbol. Both are 0 outside of words."""
    symbols = words.symbols
    unigrams = symbols * np.uint32(0x9E3779B1)
    trigrams = (
        unigrams
        + np.roll(symbols, 1) * np.uint32(0x85EBCA77)
        + np.roll(symbols, -1) * np.uint32(0xC2B2AE3D)
    )
    trigrams = (trigrams ^ trigrams >> 15) * np.uint32(0x27D4EB2F) * (symbols > 0)
    return (trigrams >> 32 - _FEATURE_BITS).astype(np.intp), (
        unigrams >> 32 - _FEATURE_BITS
    ).astype(np.intp)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path through each text's ``scores`` (words x labels), where a label switch costs ``penalty``.

    Texts are sorted longest first and decoded as a batch, so that each step handles one word of every active text.
    """
    sizes = np.diff(offsets)
    longest_first = np.argsort(-sizes, kind="stable")
    active_counts = np.searchsorted(
        -sizes[longest_first], -np.arange(sizes.max(initial=0))
    )
    step_offsets = arrays.sizes_to_offsets(active_counts)
    word_indices = offsets[longest_first][
        arrays.concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + arrays.offsets_to_row_indices(step_offsets)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            active_counts[1:].tolist(),
            strict=True,
        )
    )

    path_scores = np.ascontiguousarray(scores[word_indices].T)
    for prev_start, start, count in steps:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(word_indices))
    within_penalty = path_scores >= path_scores.max(axis=0) - penalty
    for prev_start, start, count in reversed(steps):
        next_labels = labels[start : start + count]
        keep_label = within_penalty[
            next_labels, positions[prev_start : prev_start + count]
        ]
        np.copyto(
            labels[prev_start : prev_start + count], next_labels, where=keep_label
        )
    path = np.empty_like(labels)
    path[word_indices] = labels
    return path


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes model for language identification."""

    languages: tuple[str, ...]
    weights: np.ndarray  # languages x features
    writes: np.ndarray  # scripts x languages

    def _scored_words(
        self, strings: pa.Array, alphabet: Alphabet
    ) -> tuple[np.ndarray, ...]:
        """Return the word count per text, and each word's start and end within its text, script and language scores."""
        words = alphabet.words(strings)
        trigrams, unigrams = _extract_features(words)
        scores = np.stack(
            [
                np.add.reduceat(weights[trigrams] + weights[unigrams], words.starts)
                for weights in self.weights
            ]
        )
        candidates = (self.writes | ~self.writes.any(axis=1, keepdims=True)).T[
            :, words.scripts
        ]
        scores -= np.where(candidates, scores, -np.inf).max(axis=0)
        scores = np.where(
            candidates,
            np.maximum(scores, -_MAX_EVIDENCE_PER_WORD),
            _SCRIPT_MISMATCH_SCORE,
        )
        text_starts = np.repeat(words.text_starts[:-1], np.diff(words.offsets))
        starts, ends = (
            (positions - text_starts).astype(np.int32)
            for positions in (words.starts, words.ends)
        )
        return np.diff(words.offsets), starts, ends, words.scripts, scores.T

    def predict(
        self, strings: pa.Array, alphabet: Alphabet, switch_penalty: float
    ) -> pa.StructArray:
        """Return the predicted language, score and language spans of each text."""
        chunks = [
            self._scored_words(strings[rows], alphabet)
            for rows in text_slices(strings, _BYTES_PER_CHUNK)
        ]
        counts, starts, ends, scripts, scores = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        offsets = arrays.sizes_to_offsets(counts)
        rows = arrays.offsets_to_row_indices(offsets)
        labels = viterbi_decode(scores, offsets, switch_penalty)

        shape = len(strings), len(self.languages)
        support = (ends - starts) * self.writes[scripts, labels]
        support = np.bincount(
            rows * shape[1] + labels, support, shape[0] * shape[1]
        ).reshape(shape)
        predictions = support.argmax(axis=1)
        coverage = support.max(axis=1) / np.maximum(
            arrays.reduce_rows(np.add, ends - starts, offsets, np.int64), 1
        )
        evidence = arrays.reduce_rows(
            np.add, scores * (labels == predictions[rows])[:, None], offsets, np.float64
        )
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(strings)), predictions] / odds.sum(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        runs = arrays.run_offsets(rows, labels)
        spans = arrays.to_struct_array(
            start=starts[runs[:-1]],
            end=ends[runs[1:] - 1],
            lang=names.take(labels[runs[:-1]]),
        )
        return arrays.to_struct_array(
            lang_pred=names.take(
                np.where(counts > 0, predictions, len(self.languages))
            ),
            score=coverage * confidence,
            spans=arrays.to_list_array(spans, np.searchsorted(runs, offsets)),
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> dict[str, np.ndarray]:
    """Return one array per language: its feature counts followed by its word counts per script."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            language_counts = counts.setdefault(
                language, np.zeros(_NUM_FEATURES + SCRIPT_COUNT, np.int64)
            )
            strings = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in text_slices(strings, _BYTES_PER_CHUNK):
                words = alphabet.words(strings[rows])
                for features in _extract_features(words):
                    language_counts[:_NUM_FEATURES] += np.bincount(
                        features, minlength=_NUM_FEATURES
                    )
                language_counts[_NUM_FEATURES:] += np.bincount(
                    words.scripts, minlength=SCRIPT_COUNT
                )
    return counts


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train on all rows that have a ``lang`` and a ``text`` containing letters.

    The model takes half a megabyte per language, so exceeding ``max_languages`` raises an error. With no usable
    training data, it predicts ``und`` for every text.
    """
    labelled_df = labelled_df.select("text", "lang").filter(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    collect_at_most(labelled_df.select("lang").distinct(), max_languages, "languages")
    alphabet = WorkerCached(labelled_df.sparkSession, Alphabet())
    sums = sum_arrays(
        labelled_df, lambda batches: _count_features(batches, alphabet.get())
    )
    languages = tuple(
        sorted(name for name, counts in sums.items() if counts[_NUM_FEATURES:].any())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, _NUM_FEATURES), np.float32),
            np.zeros((SCRIPT_COUNT, 1), bool),
        )

    feature_counts, script_counts = np.split(
        np.stack([sums[name] for name in languages]), [_NUM_FEATURES], axis=1
    )
    feature_counts[:, 0] = 0
    feature_probs = feature_counts / np.maximum(
        feature_counts.sum(axis=1, keepdims=True), 1
    )
    mean_probs = feature_probs.mean(axis=0)
    ratios = np.divide(
        feature_probs, mean_probs, out=np.ones_like(feature_probs), where=mean_probs > 0
    )
    weights = _EVIDENCE_WEIGHT * np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    uses_script = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(languages, weights.astype(np.float32), uses_script.T)


def predict_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``spans``, as described in ``identify_languages``."""
    worker_cache = WorkerCached(SparkSession.active(), (model, Alphabet()))

    def predict(strings: pa.Array) -> pa.Array:
        worker_model, alphabet = worker_cache.get()
        return worker_model.predict(strings, alphabet, switch_penalty)

    return make_text_udf(
        predict, _RESULT_SCHEMA, 4 * BATCH_BYTES // max(4, len(model.languages))
    )(text)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from each row's full ``text`` only.

    ``spans`` gives each span's language and character range (zero-based, end-exclusive). ``lang_pred`` is the language
    with the most letters, with ties broken alphabetically. ``score``, from 0 to 1, is its fraction of the letters times
    its probability on those letters; letters in a script that no trained language uses lower the score. A text that is
    null or has no letters is ``und`` with score 0. All rows are returned, and existing columns with these names are
    overwritten.
    """
    return with_struct_fields(docs_df, predict_language("text", model, switch_penalty))
