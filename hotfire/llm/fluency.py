"""Score text fluency by masked pseudo-likelihood (Salazar et al., 2020).

Each token in turn is masked and predicted from its context on both sides, and the log-probabilities are summed.
The model is trained on the whole corpus: Spark counts every token, and then, in a few rounds over disjoint sets of
documents, each partition trains a replica of the network and Spark averages their weights.

Each of the most frequent tokens has its own network output. All other (rare) tokens are predicted in two steps
(Brown et al., 1992): the network predicts the token's class, a hash of its suffix, and the token's count gives its
probability within that class. These probabilities grow in number with the corpus, so they are stored in a DataFrame
and joined to the texts.

To keep a masked token from leaking into its own prediction, each rare token's count is discounted by one. The mass
this frees in each class is redistributed by a byte-bigram spelling model, which is the only source of probability
for singleton and unseen tokens.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.llm import arrays
from hotfire.llm.corpus import (
    CHUNK_BYTES,
    WorkerCached,
    broadcast_if_small,
    map_batches,
    saved,
    sum_arrays,
    make_text_udf,
)
from hotfire.llm.text import (
    LETTERS_AND_DIGITS,
    WHITE_SPACE,
    Texts,
    Words,
    byte_table,
    iter_chunks,
)
from hotfire.llm.window_network import NetworkShape, WindowNetwork

_TOKEN_KINDS = byte_table(
    lambda byte: 0 if byte in WHITE_SPACE else 1 + LETTERS_AND_DIGITS[byte]
)
_SCORE_SCHEMA = "n_tokens long, n_words long, n_rare long, log_likelihood double"
_BOUNDARY_SYMBOL = 256
_CLASS_BITS = 11
_CLASSES = 1 << _CLASS_BITS
_COUNT_BATCH_TOKENS = 1 << 22
_SCORE_BATCH_TOKENS = 8192


def _tokenize(texts: Texts) -> Words:
    """Split texts into alphanumeric runs and punctuation runs."""
    kinds = texts.classes(_TOKEN_KINDS)
    boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    runs = np.flatnonzero(kinds[boundaries])
    return texts.words_at(boundaries[runs], boundaries[runs + 1])


def _class_of(suffixes: np.ndarray) -> np.ndarray:
    """Hash token suffixes (the last three bytes at most, as little-endian integers) to class ids."""
    return suffixes.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - _CLASS_BITS


def _hash_tokens(tokens: Words) -> np.ndarray:
    """Return a 64-bit hash of each token, with its class id in the lowest bits."""
    lengths = np.minimum(tokens.ends - tokens.starts, 3)
    suffixes = (
        arrays.sliding_uint64_view(tokens.raw)[tokens.ends - lengths]
        & arrays.LOW_BYTE_MASKS[lengths]
    )
    return (tokens.hashes() << _CLASS_BITS | _class_of(suffixes)).view(np.int64)


@dataclass(frozen=True)
class Predictor:
    """The part of the model that every task holds in memory.

    ``outputs`` has the network output id for each of the ``frequent`` keys, followed by one for each class.
    ``spelling[a, b]`` is the log-probability that byte ``b`` follows ``a``, where 256 marks a token boundary.
    Adding a class's ``spelling_offsets`` to the log-probability of a spelling gives its within-class log-probability.
    """

    frequent: pa.Array
    outputs: np.ndarray
    network: WindowNetwork
    spelling: np.ndarray
    spelling_offsets: np.ndarray

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into ``outputs``, falling back to the index of its class."""
        indices = pc.index_in(keys, self.frequent).fill_null(-1).to_numpy()
        return np.where(
            indices < 0, len(self.frequent) + (keys & _CLASSES - 1), indices
        )

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        radius = self.network.shape.reach
        positions = np.arange(len(ids)) + radius * (
            arrays.offsets_to_row_indices(offsets) + 1
        )
        padded = np.full(len(ids) + radius * len(offsets), self.network.inputs - 1)
        padded[positions] = ids
        return np.column_stack(
            [padded[positions + shift] for shift in range(-radius, radius + 1) if shift]
        )

    def examples(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context window, excluding the token itself, and its target output id.

        Rare tokens are represented by their class in the context too. Windows never cross text boundaries.
        """
        ids = self.outputs[self._places(_hash_tokens(tokens))]
        return self._windows(ids, tokens.offsets), ids

    def score(self, strings: pa.Array) -> pa.StructArray:
        """Return each text's token, word and rare token counts, and the pseudo-log-likelihood of its output ids."""
        texts = Texts.of(strings).lowered()
        tokens = _tokenize(texts)
        indices = self._places(_hash_tokens(tokens))
        ids = self.outputs[indices]
        windows = self._windows(ids, tokens.offsets)
        scores = np.zeros(len(ids))
        for start in range(0, len(ids), _SCORE_BATCH_TOKENS):
            batch = slice(start, start + _SCORE_BATCH_TOKENS)
            scores[batch] = self.network.log_probabilities(windows[batch], ids[batch])

        is_word = np.frombuffer(LETTERS_AND_DIGITS, np.uint8)[texts.data[tokens.starts]]
        return arrays.to_struct_array(
            n_tokens=tokens.counts,
            n_words=arrays.reduce_rows(np.add, is_word, tokens.offsets, np.int64),
            n_rare=arrays.reduce_rows(
                np.add, indices >= len(self.frequent), tokens.offsets, np.int64
            ),
            log_likelihood=arrays.reduce_rows(np.add, scores, tokens.offsets),
        )

    def rare_tokens(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return each rare token's text ``digest``, its key, and the within-class log-probability of its spelling."""
        texts = Texts.of(chunk["text"]).lowered()
        tokens = _tokenize(texts)
        keys = _hash_tokens(tokens)
        rare = np.flatnonzero(self._places(keys) >= len(self.frequent))
        data = texts.data
        keys = keys[rare]
        first_pos = tokens.starts[rare]
        last_pos = tokens.ends[rare] - 1
        bigram_pos = arrays.concat_ranges(first_pos, last_pos - first_pos)
        bigram_offsets = arrays.sizes_to_offsets(last_pos - first_pos)
        log_probs = arrays.reduce_rows(
            np.add,
            self.spelling[data[bigram_pos], data[bigram_pos + 1]],
            bigram_offsets,
        )
        log_probs += (
            self.spelling[_BOUNDARY_SYMBOL, data[first_pos]]
            + self.spelling[data[last_pos], _BOUNDARY_SYMBOL]
        )
        log_probs += self.spelling_offsets[keys & _CLASSES - 1]
        digests = chunk["digest"].take(
            arrays.offsets_to_row_indices(np.searchsorted(rare, tokens.offsets))
        )
        return pa.record_batch(
            {"digest": digests, "key": keys, "spelled": log_probs.astype(np.float32)}
        )


@dataclass(frozen=True)
class MaskedModel:
    """A predictor and a lookup table from each repeated rare token's ``key`` to its ``share`` of its class."""

    predictor: Predictor
    shares: DataFrame

    def score(self, strings: pa.Array) -> pa.StructArray:
        """Score each text with the network only. ``score_fluency`` adds rare tokens' within-class log-probabilities."""
        return self.predictor.score(strings)


def _count_tokens_and_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of tokens and byte bigrams."""

    def to_record_batch(
        is_pair: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"is_pair": np.full(len(keys), is_pair), "key": keys, "n": counts}
        )

    buffered_keys = []
    bigram_counts = np.zeros(1 << 16, np.int64)
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        texts = Texts.of(chunk["text"]).lowered()
        buffered_keys.append(_hash_tokens(_tokenize(texts)))
        bigram_counts += np.bincount(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:],
            minlength=len(bigram_counts),
        )
        if sum(map(len, buffered_keys)) >= _COUNT_BATCH_TOKENS:
            yield to_record_batch(
                False, *np.unique(np.concatenate(buffered_keys), return_counts=True)
            )
            buffered_keys = []
    if buffered_keys:
        yield to_record_batch(
            False, *np.unique(np.concatenate(buffered_keys), return_counts=True)
        )
    yield to_record_batch(
        True, np.flatnonzero(bigram_counts), bigram_counts[bigram_counts > 0]
    )


def _token_byte_bigram_counts(bigram_counts: np.ndarray) -> np.ndarray:
    """Convert raw byte bigram counts to within-token counts, with token boundaries at index 256."""
    kinds = np.frombuffer(_TOKEN_KINDS, np.uint8)
    boundary_counts = bigram_counts * (kinds[:, None] != kinds)
    counts = np.pad((bigram_counts - boundary_counts) * (kinds > 0), (0, 1))
    (
        counts[_BOUNDARY_SYMBOL, :_BOUNDARY_SYMBOL],
        counts[:_BOUNDARY_SYMBOL, _BOUNDARY_SYMBOL],
    ) = (boundary_counts.sum(axis) * (kinds > 0) for axis in (0, 1))
    return counts


def _byte_model_class_probabilities(transitions: np.ndarray) -> np.ndarray:
    """Return the probability of each class for a token sampled from the byte bigram model ``transitions``."""
    start_probs = transitions[_BOUNDARY_SYMBOL, :_BOUNDARY_SYMBOL]
    inner_probs = transitions[:_BOUNDARY_SYMBOL, :_BOUNDARY_SYMBOL]
    end_probs = transitions[:_BOUNDARY_SYMBOL, _BOUNDARY_SYMBOL]
    unigrams = np.arange(_BOUNDARY_SYMBOL)
    final_bigram_probs = inner_probs * end_probs
    bigrams = (unigrams[:, None] | unigrams << 8).ravel()
    class_probs = np.bincount(_class_of(unigrams), start_probs * end_probs, _CLASSES)
    class_probs += np.bincount(
        _class_of(bigrams),
        (start_probs[:, None] * final_bigram_probs).ravel(),
        _CLASSES,
    )
    for byte, expected_visits in enumerate(
        np.linalg.solve(np.eye(_BOUNDARY_SYMBOL) - inner_probs.T, start_probs)
    ):
        class_probs += expected_visits * np.bincount(
            _class_of(byte | bigrams << 8),
            (inner_probs[byte, :, None] * final_bigram_probs).ravel(),
            _CLASSES,
        )
    return class_probs


def _init_model_from_counts(
    texts_df: DataFrame, max_frequent_tokens: int, shape: NetworkShape, seed: int
) -> MaskedModel:
    """Initialize an untrained model from exact counts over all texts."""
    partial_counts_df = map_batches(
        texts_df, _count_tokens_and_bigrams, "is_pair boolean, key long, n long"
    )
    counts_df = saved(
        partial_counts_df.groupBy("is_pair", "key").agg(F.sum("n").alias("n"))
    )
    tokens_df = counts_df.filter("NOT is_pair").select("key", "n")
    top_tokens = (
        tokens_df.filter("n > 1")
        .orderBy(F.desc("n"), "key")
        .limit(max_frequent_tokens)
        .toArrow()
    )
    top_tokens = top_tokens.sort_by([("n", "descending"), ("key", "ascending")])
    rare_df = tokens_df.withColumn("class", F.pmod("key", F.lit(_CLASSES)))
    if len(top_tokens):
        cutoff_count = top_tokens["n"][-1].as_py()
        cutoff_key = top_tokens["key"][-1].as_py()
        rare_df = rare_df.filter(
            (F.col("n") < cutoff_count)
            | (F.col("n") == cutoff_count) & (F.col("key") > cutoff_key)
        )
    classes_df = saved(
        rare_df.groupBy("class").agg(
            F.sum("n").alias("total"), F.count("*").alias("members")
        )
    )
    # Add one pseudo-count per class for the spelling model, so that empty classes have probability mass too.
    shares_df = (
        rare_df.filter("n > 1")
        .join(F.broadcast(classes_df), "class")
        .selectExpr("key", "(n - 1) / (total + 1) AS share")
    )

    class_totals = np.zeros(_CLASSES)
    class_sizes = np.zeros(_CLASSES)
    bigram_counts = np.zeros((256, 256))
    for row in classes_df.collect():
        class_totals[row["class"]], class_sizes[row["class"]] = row.total, row.members
    for row in counts_df.filter("is_pair").collect():
        bigram_counts[divmod(row.key, 256)] = row.n
    transitions = _token_byte_bigram_counts(bigram_counts) + 0.1
    transitions /= transitions.sum(axis=1, keepdims=True)
    offsets = np.log(
        (class_sizes + 1)
        / (class_totals + 1)
        / _byte_model_class_probabilities(transitions)
    )

    frequencies = np.append(top_tokens["n"].to_numpy(), class_totals)
    order = np.argsort(-frequencies, kind="stable")
    network = WindowNetwork.from_counts(len(order) + 1, frequencies[order], shape, seed)
    predictor = Predictor(
        top_tokens["key"].combine_chunks(),
        np.argsort(order),
        network,
        np.log(transitions),
        offsets,
    )
    return MaskedModel(predictor, saved(shares_df))


def _train_one_round(
    texts_df: DataFrame,
    model: Predictor,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Predictor:
    """Run one Adagrad pass on each partition and average the resulting models, weighted by token count."""
    cached_predictor = WorkerCached(texts_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        predictor = cached_predictor.get()
        rng = np.random.default_rng(seed)
        num_tokens = 0
        network = predictor.network.with_weights(predictor.network.weights)
        squared_grad_sum = np.ones_like(network.weights)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            windows, ids = predictor.examples(
                _tokenize(Texts.of(chunk["text"]).lowered())
            )
            order = rng.permutation(len(ids))
            for start in range(0, len(ids), batch_size):
                batch = order[start : start + batch_size]
                gradient = network.gradient(windows.take(batch, axis=0), ids[batch])
                squared_grad_sum += gradient * gradient
                network.weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
            num_tokens += len(ids)
        return (
            {
                "weights": network.weights.astype(np.float64) * num_tokens,
                "tokens": np.array([num_tokens]),
            }
            if num_tokens
            else {}
        )

    sums = sum_arrays(texts_df, train_partition)
    return (
        replace(
            model, network=model.network.with_weights(sums["weights"] / sums["tokens"])
        )
        if sums
        else model
    )


def train_masked_model(
    docs_df: DataFrame,
    max_frequent_tokens: int = 8192,
    shape: NetworkShape = NetworkShape(),
    turns: int = 3,
    batch_size: int = 8192,
    learning_rate: float = 0.2,
    seed: int = 1,
) -> MaskedModel:
    """Train for one epoch on the ``text`` column, averaging the partitions' weights ``turns`` times.

    Tokens are alphanumeric runs or punctuation runs, with ASCII letters lowercased. The vocabulary covers every token
    that occurs more than once: the top ``max_frequent_tokens`` directly, and all others through their classes.
    The weights depend slightly on how the rows are partitioned. With ``turns=0`` the model uses frequencies only, and
    with no training tokens the spelling model is uniform over bytes.
    """
    model = _init_model_from_counts(
        docs_df.select("text"), max_frequent_tokens, shape, seed
    )
    predictor = model.predictor
    assigned_round = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(turns))
    for round_index in range(turns):
        texts_df = docs_df.select("text").filter(assigned_round == round_index)
        predictor = _train_one_round(
            texts_df,
            predictor,
            batch_size,
            learning_rate / (1 + round_index),
            seed + round_index,
        )
    return replace(model, predictor=predictor)


def _mean_log_shares(
    docs_df: DataFrame, predictor: WorkerCached[Predictor], shares_df: DataFrame
) -> DataFrame:
    """Average rare tokens' within-class log-probabilities by text ``digest``. A sum would double-count duplicates."""

    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(predictor.get().rare_tokens, iter_chunks(batches, CHUNK_BYTES))

    texts_df = docs_df.select("text", F.xxhash64("text").alias("digest"))
    tokens_df = map_batches(
        texts_df, extract_rare_tokens, "digest long, key long, spelled float"
    )
    joined_df = tokens_df.join(shares_df.hint("shuffle_hash"), "key", "left")
    return saved(
        joined_df.groupBy("digest").agg(
            F.expr("avg(coalesce(ln(share + exp(spelled)), spelled)) AS mean")
        )
    )


def score_fluency(docs_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``n_words``, the summed ``log_likelihood`` of each full ``text``, and its ``score``.

    The score is the log-likelihood per word; higher is more fluent. It is not normalized per token, since easily
    predicted punctuation would inflate it. Singleton and unseen tokens fall back to the spelling model, so gibberish
    scores low. A null or blank text has a log-likelihood of 0, and a text without words counts as one word. All rows
    are returned, and existing columns with these names are overwritten.
    """
    cached_predictor = WorkerCached(docs_df.sparkSession, model.predictor)
    network_col, digest_col, mean_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("own", "digest", "mean")
    )
    means_df = broadcast_if_small(
        _mean_log_shares(docs_df, cached_predictor, model.shares).toDF(
            digest_col, mean_col
        )
    )
    network_scores = make_text_udf(
        lambda strings: cached_predictor.get().score(strings), _SCORE_SCHEMA
    )("text")
    scored_df = docs_df.withColumns(
        {network_col: network_scores, digest_col: F.xxhash64("text")}
    ).join(means_df, digest_col, "left")
    log_likelihood = F.expr(
        f"{network_col}.log_likelihood + if({network_col}.n_rare > 0, {network_col}.n_rare * {mean_col}, 0)"
    )
    count_columns = {name: F.col(network_col)[name] for name in ("n_tokens", "n_words")}
    scored_df = scored_df.withColumns(
        count_columns | {"log_likelihood": log_likelihood}
    ).drop(network_col, digest_col, mean_col)
    return scored_df.withColumn(
        "score", F.expr("log_likelihood / greatest(n_words, 1)")
    )
