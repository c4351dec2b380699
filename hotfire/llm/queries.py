"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.llm.arrays import list_offsets
from hotfire.llm.contamination import find_contamination
from hotfire.llm.embeddings import group_similar_vectors
from hotfire.llm.fluency import score_fluency, train_masked_model
from hotfire.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from hotfire.llm.language import identify_languages, train_language_model
from hotfire.llm.lines import remove_similar_lines
from hotfire.llm.minhash import group_near_duplicates
from hotfire.llm.pieces import PieceModel, encode_pieces
from hotfire.llm.quality import train_quality_model, score_quality
from hotfire.llm.substrings import remove_repeated_passages
from hotfire.llm.token_store import Encoder, read_token_store, write_token_store
from hotfire.operators.staging import new_staging_path

END_OF_DOCUMENT = 1
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACING = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its spans, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood under a model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_fluency(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "n_words", "log_likelihood", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with the labels of one of three folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    )
    return score_quality(docs, model).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = F.trim(F.regexp_replace("text", _IRREGULAR_SPACING, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def _crc32_checksums(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = list_offsets(ids).tolist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC, read them back, and return each document's offset, token count and checksum."""
    path = out_dir or new_staging_path(spark, "token-store")
    encoder = Encoder.load(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    write_token_store(
        read_table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT, path
    )
    checksum = F.arrow_udf(_crc32_checksums, "long")("ids")
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line from each document."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold=0.8
    )
    return cleaned.select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with benchmark items, and hash the matching item ids."""
    hits = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking pairs with a cosine similarity of at least 0.9."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")
