"""Read input tables and locate tokenizer files for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hotfire.errors import HotfireError

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise HotfireError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)
