"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.llm.arrays import matrix_to_list_array
from hotfire.llm.boosted_classifier import BoostingParams, FlatForest, fit_forest
from hotfire.llm.corpus import deduplicate_by_key, make_text_udf
from hotfire.llm.text_statistics import text_statistics


def _statistics_matrix(strings: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(strings).values()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> FlatForest:
    """Fit boosted trees on text statistics of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_labelled`` documents are sampled by a hash of their id, which bounds the data broadcast and
    collected. Null labels, labels with no matching document and documents with conflicting labels are ignored. If
    no labels remain, the model scores every text as 0.5.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(texts, "doc_id", "semi")
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    stats_udf = make_text_udf(
        lambda strings: matrix_to_list_array(_statistics_matrix(strings)),
        "array<double>",
    )
    examples = texts.join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", stats_udf("text").alias("numbers")
    )
    table = examples.toArrow().sort_by("doc_id")
    features = (
        table["numbers"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 0)
    )
    return fit_forest(features, table["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: FlatForest) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the ``predicted`` label.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. Null text is scored as empty. All rows are
    returned, and existing columns with these names are replaced.
    """
    score_udf = make_text_udf(
        lambda strings: pa.array(model.probabilities(_statistics_matrix(strings))),
        "double",
    )
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
