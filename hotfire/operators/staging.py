"""Materialise intermediate results so that they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.errors import HotfireError
from hotfire.operators.frames import aggregate, with_columns, create_local_df
from hotfire.session import temporary_conf_defaults, max_broadcast_rows, max_group_rows


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which every executor can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise HotfireError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="hotfire-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the staging directory. Use for results that are read more than once."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet. Use for wide or large results that benefit from column pruning or filter pushdown."""
    path = new_staging_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_iteration(rows: DataFrame) -> DataFrame:
    """Like ``stage_table``, but clean up shuffle files immediately so they do not accumulate across iterations."""
    with temporary_conf_defaults(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage_table(rows)


@dataclass(frozen=True)
class SideTable:
    """A materialised table that records whether it is small enough to broadcast in joins."""

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "SideTable":
        """Stage ``rows`` once, and collect them into a local DataFrame if they are within the broadcast limit."""
        spark = rows.sparkSession
        limit = max_broadcast_rows(spark)
        staged_df = rows if rows.isLocal() else stage(rows)
        head = staged_df.coalesce(1).limit(limit + 1).collect()
        if len(head) > limit:
            return cls(staged_df, small=False)
        return cls(create_local_df(spark, head, rows.schema), small=True)

    def narrowed(self, func: Callable[[DataFrame], DataFrame]) -> "SideTable":
        """Apply ``func``, such as a filter or a projection, to the table. It must not add rows."""
        return SideTable(func(self.frame), self.small)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Use for joins without key skew."""
        return F.broadcast(self.frame) if self.small else self.frame

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the table to possibly skewed ``rows``: broadcast it if small, otherwise salt the hot keys."""
        if self.small:
            return rows.join(F.broadcast(self.frame), list(keys), how)
        salt_counts_df = aggregate(
            rows,
            keys,
            {"_salts": f"ceil(count(*) / {max_group_rows(rows.sparkSession)})"},
        )
        hot_keys = SideTable.of(salt_counts_df.filter("_salts > 1"))
        if hot_keys.frame.isEmpty():
            return rows.join(self.frame, list(keys), how)

        def add_salt(df: DataFrame, salt_template: str) -> DataFrame:
            joined_df = df.join(hot_keys.hinted(), list(keys), "left")
            return with_columns(
                joined_df, {"_salt": salt_template.format("coalesce(_salts, 1)")}
            ).drop("_salts")

        salted_df = add_salt(rows, "pmod(xxhash64(*), {})")
        replicated_df = add_salt(self.frame, "explode(sequence(0, {} - 1))")
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
