"""Feature tables for the modelling jobs, built from the archive or a delivery, or loaded from a cache."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession

from hotfire.errors import EmptySplitError
from hotfire.models.features import (
    STANDARD_SPEC,
    TARGET,
    FeatureSpec,
    build_feature_rows,
    select_model_runs,
)
from hotfire.models.trainers import FeatureSet
from hotfire.operators.frames import aggregate, run_concurrently
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import stage, stage_table
from hotfire.schema import SPLITS
from hotfire.sources.delivery import Delivery
from hotfire.sources.metadata_csv import latest_line_per_run, parse_metadata
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.recording_csv import (
    ParsedFiles,
    current_files,
    failed_runs,
    with_recording,
)
from hotfire.sources.tables import read_table

log = logging.getLogger(__name__)


class RunSource(ABC):
    """A lazily loaded source of raw runs and their readings."""

    @abstractmethod
    def runs(self, max_runs: int | None = None) -> DataFrame:
        """Return one row per run, with its ``split`` and recording key."""

    @property
    @abstractmethod
    def recordings(self) -> Recordings:
        """The readings of all runs."""

    def features(self, split: str, spec: FeatureSpec = STANDARD_SPEC) -> FeatureSet:
        """Build the feature rows for one split, filtering the readings before applying window functions."""
        runs = self.runs().filter(f"split = '{split}'")
        return FeatureSet(
            build_feature_rows(self.recordings.only(runs), runs, spec), spec
        )


@dataclass
class ArchivedRuns(RunSource):
    """Runs read from the archive tables in a data folder."""

    spark: SparkSession
    data_dir: str

    def runs(self, max_runs=None):
        return select_model_runs(
            read_table(self.spark, self.data_dir, "run_metadata"), max_runs
        )

    @cached_property
    def recordings(self):
        return Recordings.of(read_table(self.spark, self.data_dir, "run_samples"))


@dataclass
class DeliveredRuns(RunSource):
    """Runs read from a delivery. Runs without a readable recording are reported in ``out`` and skipped."""

    delivery: Delivery
    out: OutputFolder

    def runs(self, max_runs=None):
        return select_model_runs(self._matched, max_runs).filter("status = 'ok'")

    @cached_property
    def recordings(self):
        runs = self.runs()
        return self._files.recordings(runs)

    @cached_property
    def _files(self) -> ParsedFiles:
        return ParsedFiles.of(current_files(self.delivery.recording_files))

    @cached_property
    def _matched(self) -> DataFrame:
        metadata, files = run_concurrently(
            self.out.spark,
            [lambda: parse_metadata(self.delivery.metadata_lines), lambda: self._files],
        )
        matched = stage(
            with_recording(
                select_model_runs(latest_line_per_run(metadata.accepted)),
                files.current(),
            )
        )
        skipped = self.out.report("failed_runs", failed_runs(matched))
        log.info(
            "Skipped %d runs whose recording is missing or unreadable.", skipped.count()
        )
        return matched


@dataclass(frozen=True)
class FeatureOptions:
    """The feature spec, the run limit per split, and the cache read and write settings."""

    spec: FeatureSpec = STANDARD_SPEC
    max_runs: int | None = None
    use_cache: bool = False
    save_cache: bool = False

    @property
    def cache_name(self) -> str:
        """The cache folder, keyed by feature spec and run limit so that different options never share a cache."""
        runs = "all_runs" if self.max_runs is None else f"first_{self.max_runs}_runs"
        kind = "candidates" if self.spec.candidates else "standard"
        return f"features/{kind}_lag{self.spec.lag}_window{self.spec.rolling_window}_{runs}"


@dataclass(frozen=True)
class Splits:
    """The staged or saved feature rows of the train and test units."""

    train: FeatureSet
    test: FeatureSet

    def require_rows(self) -> "Splits":
        """Return ``self``, or raise ``EmptySplitError`` if either split is empty."""
        for split, feature_set in zip(SPLITS, (self.train, self.test), strict=True):
            if feature_set.rows.isEmpty():
                raise EmptySplitError(
                    f"The {split} split has no feature rows: it needs a listed run with more than "
                    f"{feature_set.spec.lag} complete readings in a row."
                )
        return self


def prepare_features(
    source: RunSource, out: OutputFolder, options: FeatureOptions | None = None
) -> Splits:
    """Return the feature rows of both splits. With ``use_cache``, only splits without a complete cache are built."""
    options = options or FeatureOptions()
    cache = out / options.cache_name
    rows_by_split = {
        split: cache.read(split)
        for split in SPLITS
        if options.use_cache and cache.has(split)
    }
    if missing_splits := [split for split in SPLITS if split not in rows_by_split]:
        recordings = source.recordings
        runs = source.runs(options.max_runs)

        def build_split(split: str) -> tuple[str, DataFrame]:
            observation = Observation()
            split_runs = runs.filter(f"split = '{split}'")
            feature_rows = build_feature_rows(
                recordings.only(split_runs),
                split_runs,
                options.spec,
                counts=observation,
            )
            materialised = (
                cache.write(split, feature_rows)
                if options.save_cache
                else stage_table(feature_rows)
            )
            log.info(
                "Left out %d %s readings for missing values.",
                observation.get["left_out"],
                split,
            )
            return split, materialised

        with recordings.small_scans():
            rows_by_split.update(
                run_concurrently(
                    out.spark, [partial(build_split, split) for split in missing_splits]
                )
            )
    return Splits(*(FeatureSet(rows_by_split[split], options.spec) for split in SPLITS))


def summarise_features(splits: Splits) -> DataFrame:
    """Return each run's feature row count, position range, and target and feature means."""
    mean_exprs = ", ".join(f"avg({name})" for name in splits.train.features)
    aggregations = {
        "n_rows": "count(*)",
        "first_pos": "min(pos)",
        "last_pos": "max(pos)",
        "thrust_mean": f"avg({TARGET})",
        "feature_means": f"array({mean_exprs})",
    }
    return aggregate(
        splits.train.rows.unionByName(splits.test.rows), ["uid", "split"], aggregations
    )
