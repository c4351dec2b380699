"""Streaming feature engineering, scoring and incremental ridge regression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from hotfire.models.evaluation import score
from hotfire.models.features import (
    HISTORY_COLUMNS,
    ROW_KEY,
    STANDARD_SPEC,
    TARGET,
    FeatureSpec,
    normalize_history_columns,
    select_run_covariates,
    with_rolling_features,
)
from hotfire.models.linear import DEFAULT_ALPHA, TERMS_SCHEMA, fit_linear
from hotfire.models.trainers import Model
from hotfire.operators.frames import with_columns, create_local_df
from hotfire.operators.moments import MOMENT_CELLS_SCHEMA, Moments, compute_moments
from hotfire.operators.staging import SideTable, stage
from hotfire.sources.outputs import matching_paths
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by
from hotfire.streaming.job import StreamJob
from hotfire.streaming.segments import (
    SEGMENT_SIZE,
    Chunks,
    pack,
    segment_expr,
    unpack_bitmap,
    update_segments,
)

PREDICTIONS_SCHEMA = (
    "model_name string, uid bigint, pos bigint, measured_at timestamp, thrust double, prediction double, "
    "residual double"
)
_READING_DTYPE = np.dtype(
    [("measured_us", "i8"), *((column, "f8") for column in HISTORY_COLUMNS)]
)


def with_streaming_lags(feed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add lag columns, emitting each reading once, as soon as it and its full lookback window have arrived.

    Lags never span a gap left by a lost packet. The last readings of a segment are replicated to the next
    segment, and a reading's values are evicted from state once no later position can need them.
    """
    lags = spec.lags
    max_lag = max(lag for _, lag in lags.values())
    buffer_size = max_lag + SEGMENT_SIZE
    window = np.ones(max_lag + 1)

    def has_full_lookback(seen: np.ndarray) -> np.ndarray:
        return np.convolve(seen, window, "valid") > max_lag

    def emit_ready_rows(
        key: tuple[int, int], chunks: Chunks, state: GroupState
    ) -> Chunks:
        uid = key[0]
        first_pos = key[1] * SEGMENT_SIZE - max_lag
        seen_bitmap, retained_bitmap, retained_values = (
            state.get if state.exists else (b"", b"", b"")
        )
        seen = unpack_bitmap(seen_bitmap, buffer_size)
        readings = np.zeros(buffer_size, _READING_DTYPE)
        readings[unpack_bitmap(retained_bitmap, buffer_size)] = np.frombuffer(
            retained_values, _READING_DTYPE
        )
        emitted = has_full_lookback(seen)
        for chunk in chunks:
            offsets = chunk["pos"].to_numpy() - first_pos
            seen[offsets] = True
            for column in _READING_DTYPE.names:
                readings[column][offsets] = chunk[column].to_numpy()

        ready = has_full_lookback(seen)
        retained = seen & (np.convolve(~ready, window) > 0)
        state.update((pack(seen), pack(retained), readings[retained].tobytes()))
        emit_offsets = np.flatnonzero(ready & ~emitted) + max_lag
        if not len(emit_offsets):
            return
        current_values = {
            column: readings[column][emit_offsets] for column in _READING_DTYPE.names
        }
        lag_values = {
            name: readings[column][emit_offsets - lag]
            for name, (column, lag) in lags.items()
        }
        yield pd.DataFrame(
            {
                "uid": uid,
                "pos": first_pos + emit_offsets,
                **current_values,
                **lag_values,
            }
        )

    readings_df = with_columns(feed, {"measured_us": "unix_micros(measured_at)"})
    first_segment = segment_expr("pos")
    last_segment = segment_expr(f"pos + {max_lag}")
    segmented_df = with_columns(
        normalize_history_columns(readings_df, [*ROW_KEY, "measured_us"]),
        {"segment": f"explode(sequence({first_segment}, {last_segment}))"},
    )
    values_ddl = ", ".join(f"{name} double" for name in (*HISTORY_COLUMNS, *lags))
    output_schema = f"uid bigint, pos bigint, measured_us bigint, {values_ddl}"
    lagged_df = update_segments(
        segmented_df,
        emit_ready_rows,
        output_schema,
        "seen binary, held binary, held_values binary",
    )
    return with_columns(lagged_df, {"measured_at": "timestamp_micros(measured_us)"})


def build_batch_features(
    lagged_df: DataFrame, runs_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Build features for one micro-batch of ``with_streaming_lags``, using the same logic as for the archive.

    Covariates are filtered to the runs in the micro-batch, which keeps the join small and avoids skew.
    """
    lagged_df = stage(lagged_df)
    batch_uids = SideTable.of(lagged_df.select("uid").distinct())
    covariates = SideTable.of(
        select_run_covariates(runs_df).join(batch_uids.hinted(), "uid", "left_semi")
    )
    return with_rolling_features(covariates.join_to(lagged_df, ["uid"]), spec).where(
        "complete"
    )


@dataclass(frozen=True)
class LiveScoringJob(StreamJob):
    """Predict thrust for live readings with every model. A replayed micro-batch overwrites its own partition."""

    name = "predictions"
    runs: DataFrame
    models: Mapping[str, Model]
    spec: FeatureSpec = STANDARD_SPEC

    def writer(self, feed):
        return with_streaming_lags(feed, self.spec).writeStream.foreachBatch(
            self._score_batch
        )

    def result(self):
        spark = self.out.spark
        output_path = self.out.path(self.name)
        if not matching_paths(spark, f"{output_path}/batch=0"):
            return create_local_df(spark, [], PREDICTIONS_SCHEMA)
        return spark.read.schema(PREDICTIONS_SCHEMA).parquet(output_path).drop("batch")

    def _score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score(
            build_batch_features(batch_df, self.runs, self.spec),
            self.models,
            [*ROW_KEY, "measured_at"],
        )
        self.out.write(f"{self.name}/batch={batch_id}", scored_df)


@dataclass(frozen=True)
class RidgeRefreshJob(StreamJob):
    """Incrementally fit a ridge model on the train split by merging each micro-batch into the stored moments.

    The result matches a full refit on all rows, without rereading earlier rows.
    """

    name = "moments"
    runs: DataFrame
    alpha: float = DEFAULT_ALPHA
    spec: FeatureSpec = STANDARD_SPEC

    @property
    def moments_table(self) -> VersionedTable:
        return VersionedTable(
            self.out / self.name, keep_latest_by(["i", "j"]), MOMENT_CELLS_SCHEMA
        )

    @property
    def model_table(self) -> VersionedTable:
        return VersionedTable(
            self.out / "model",
            keep_latest_by(["feature"]),
            f"{TERMS_SCHEMA}, n_train bigint",
        )

    def writer(self, feed):
        return with_streaming_lags(feed, self.spec).writeStream.foreachBatch(
            self._learn_batch
        )

    def result(self):
        return self.model_table.read()

    def _saved_moments(self) -> Moments | None:
        cells = self.moments_table.read().collect()
        return Moments.of_cells([*self.spec.names, TARGET], cells) if cells else None

    def _learn_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.out.spark
        train_df = build_batch_features(
            batch_df, self.runs.where("split = 'train'"), self.spec
        )
        if batch_moments := compute_moments(train_df, [*self.spec.names, TARGET]):
            stored = self._saved_moments()
            self.moments_table.upsert(
                (stored + batch_moments if stored else batch_moments).to_frame(spark),
                batch_id,
            )
            # Reread the table to avoid double counting: the stored moments already include a replayed micro-batch.
            total_moments = self._saved_moments()
            terms_df = fit_linear(total_moments, self.spec.names, self.alpha).to_frame(
                spark
            )
            self.model_table.upsert(
                with_columns(terms_df, {"n_train": f"{total_moments.n}L"}), batch_id
            )
