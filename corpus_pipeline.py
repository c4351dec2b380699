"""Five-stage pipeline that turns raw documents into the token ids of a training corpus.

Each stage reads the output of the previous one, and its result is checkpointed to shared storage before the next
begins. All stages except the last preserve their input columns, regardless of column names. Empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.llm.contamination import remove_contaminated
from hotfire.llm.corpus import deduplicate_by_key, saved, without
from hotfire.llm.inputs import PIECE_MODEL, read_table, get_tokenizer_path
from hotfire.llm.language import predict_language, train_language_model
from hotfire.llm.lines import remove_similar_lines
from hotfire.llm.minhash import group_near_duplicates
from hotfire.llm.pieces import PieceModel, encode_pieces
from hotfire.session import start_session

# Low enough to retain documents that mix two or three languages.
MIN_LANGUAGE_SCORE = 0.25


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose language is recognised by a model trained on the ``lang`` labels.

    Drops texts that are null, contain no letters, or are mostly in a script that no known language uses. A row's
    ``lang`` and id may be null; if every ``lang`` is null, no language is learned and the result is empty.
    """
    return docs.filter(
        predict_language("text", train_language_model(docs))["score"]
        >= MIN_LANGUAGE_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute ``n_chars``.

    A document is dropped if this removes all its words; one that had no words is left unchanged. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the row whose text sorts last.
    """
    removed_col = f"removed_{uuid.uuid4().hex}"
    cleaned = remove_similar_lines(docs, report=removed_col)
    filtered = cleaned.filter(
        (F.size(removed_col) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ).drop(removed_col)
    return (
        filtered.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, threshold 0.8).

    Texts without words never match and are retained. Null and duplicate ids are handled as in ``deduplicate_lines``.
    """
    return without(
        deduplicate_by_key(docs),
        group_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with passages in the ``benchmark`` table.

    Texts without words are retained. Null and duplicate ids are handled as in ``deduplicate_lines``.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and ``round_trip`` per row; null text has no token ids."""
    encoded = encode_pieces(docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL)))
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
