"""Command-line interface: ``python -m hotfire explore|merge|clean|publish|model|stream [INPUT] OUTPUT``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hotfire.errors import HotfireError
from hotfire.models.features import STANDARD_SPEC, FeatureSpec, select_model_runs
from hotfire.models.linear import models_from_terms
from hotfire.models.store import MODEL_CLASSES, TrainedModel
from hotfire.models.trainers import (
    GradientBoostingTrainer,
    RandomForestTrainer,
    LeastSquaresTrainer,
    RidgeTrainer,
    Trainer,
)
from hotfire.models.trees.binned import DEFAULT_BINS
from hotfire.models.trees.boosting import TreeSettings
from hotfire.plans import experiments, exploration, handover, modelling, processing
from hotfire.plans.feature_tables import (
    ArchivedRuns,
    DeliveredRuns,
    FeatureOptions,
    prepare_features,
)
from hotfire.session import start_session
from hotfire.sources.delivery import Delivery
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.tables import Archive, read_table, stream_table
from hotfire.streaming.files import FileMetricsJob
from hotfire.streaming.job import StreamJob
from hotfire.streaming.models import LiveScoringJob, RidgeRefreshJob
from hotfire.streaming.pulses import ValvePulsesJob
from hotfire.streaming.readings import ArchiveReadingsJob
from hotfire.streaming.totals import RunTotalsJob, WindowStatisticsJob

MAX_DISPLAY_ROWS = 30
SIMPLE_STREAM_JOBS = {
    "files": FileMetricsJob,
    "readings": ArchiveReadingsJob,
    "totals": RunTotalsJob,
    "seconds": WindowStatisticsJob,
    "pulses": ValvePulsesJob,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("hotfire").setLevel(logging.INFO)
    try:
        args.run(
            args,
            OutputFolder(spark or start_session(), args.output, csv_copies=args.csv),
        )
    except HotfireError as error:
        print(f"hotfire: {error}", file=sys.stderr)
        return 1
    return 0


def _explore(args: argparse.Namespace, out: OutputFolder) -> None:
    def process_archive(out: OutputFolder) -> DataFrame:
        archive = Archive.read(out.spark, args.input)
        out.report("cleaning_report", processing.build_archive_cleaning_report(archive))
        return processing.process_archive(archive, out)

    process_delivery = partial(
        processing.process_delivery, Delivery(out.spark, args.input), export=args.export
    )
    results = exploration.run_exploration(
        process_archive if args.archive else process_delivery, out, args.stages
    )
    if "statistics" in results:
        _show(results["statistics"].filter("item = 'runs'"))


def _merge(args: argparse.Namespace, out: OutputFolder) -> None:
    _show(
        processing.merge_delivery(Delivery(out.spark, args.input), out)
        .groupBy("origin")
        .count()
    )


def _clean(args: argparse.Namespace, out: OutputFolder) -> None:
    report = handover.write_cleaned_delivery(
        Delivery(out.spark, args.input), out, not args.keep_impossible
    )
    _show(
        report.groupBy("status").sum(
            "rows_in", "duplicates_removed", "impossible_removed", "rows_out"
        )
    )


def _publish(_: argparse.Namespace, out: OutputFolder) -> None:
    _show(handover.publish_datasets(out).select("dataset", "n_rows").distinct())


def _model(args: argparse.Namespace, out: OutputFolder) -> None:
    if args.archive:
        source = ArchivedRuns(out.spark, args.input)
    else:
        source = DeliveredRuns(Delivery(out.spark, args.input), out)
    spec = FeatureSpec(args.lag, args.rolling_window)
    options = FeatureOptions(spec, args.max_runs, args.use_cache, args.save_cache)
    splits = prepare_features(source, out, options).require_rows()

    models = modelling.train_or_load(
        splits.train, out, _select_trainers(args), dict(args.load)
    )
    _show(modelling.compare_models(models, splits.test, out))
    if not args.skip_charts:
        modelling.write_model_charts(models, source, splits.test, out)
    if args.select_features:
        selection_results = experiments.study_features(
            splits, out, args.sample_size, args.neighbours
        )
        _show(selection_results.drop("features"))
    if args.tune:
        searches = {
            kind: search
            for kind, search in experiments.SEARCHES.items()
            if kind in models
        }
        _show(
            experiments.tune_models(
                splits, out, searches, args.sample_size, args.test_sample_size
            )
        )


def _select_trainers(args: argparse.Namespace) -> list[Trainer]:
    boosting_settings = TreeSettings(
        args.rounds,
        args.max_depth,
        args.learning_rate,
        args.min_leaf_rows,
        args.l2_penalty,
    )
    trainers = (
        RidgeTrainer(args.alpha),
        LeastSquaresTrainer(),
        RandomForestTrainer(
            args.forest_trees, args.forest_depth, args.bins, args.forest_share
        ),
        GradientBoostingTrainer(
            boosting_settings, not args.no_early_stopping, args.bins
        ),
    )
    return [trainer for trainer in trainers if {trainer.kind, "all"} & set(args.models)]


def _stream(args: argparse.Namespace, out: OutputFolder) -> None:
    table = "recording_files" if args.job == "files" else "live_samples"
    input_stream = stream_table(out.spark, args.input, table, args.files_per_batch)
    job = _build_stream_job(args, out)
    if args.every:
        job.start(input_stream, processingTime=args.every).awaitTermination()
    else:
        _show(job.catch_up(input_stream))


def _build_stream_job(args: argparse.Namespace, out: OutputFolder) -> StreamJob:
    if args.job in SIMPLE_STREAM_JOBS:
        return SIMPLE_STREAM_JOBS[args.job](out)
    runs = select_model_runs(read_table(out.spark, args.input, "run_metadata"))
    if args.job == "ridge":
        return RidgeRefreshJob(out, runs)
    if args.model:
        trained = TrainedModel.load(out.spark, args.model)
        return LiveScoringJob(
            out, runs, {trained.facts.kind: trained.model}, trained.spec
        )
    terms = read_table(out.spark, args.input, "saved_models")
    return LiveScoringJob(out, runs, models_from_terms(terms, STANDARD_SPEC.names))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hotfire", description="Analyse engine test-bench recordings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, reads_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=handler)
        if reads_input:
            subparser.add_argument(
                "input",
                help="folder with metadata.csv, train/ and test/, or with Parquet tables",
            )
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--csv", action="store_true", help="also write the reports as CSV"
        )
        subparser.add_argument("--log-file", help="write the log to this file")
        return subparser

    explore = add_command(
        "explore", _explore, "clean the runs, then write statistics and chart tables"
    )
    explore.add_argument(
        "--stages", nargs="+", choices=exploration.STAGES, default=exploration.STAGES
    )
    source = explore.add_mutually_exclusive_group()
    source.add_argument(
        "--archive", action="store_true", help="read the archive instead of a delivery"
    )
    source.add_argument(
        "--export",
        action="store_true",
        help="also write every cleaned recording as CSV",
    )

    add_command("merge", _merge, "upsert a delivery into the saved run dataset")
    clean = add_command(
        "clean",
        _clean,
        "write a cleaned copy of every CSV recording, under its own name",
    )
    clean.add_argument(
        "--keep-impossible",
        action="store_true",
        help="keep readings beyond the sensors' ranges",
    )
    add_command(
        "publish",
        _publish,
        "write the saved run dataset as CSV, with control totals",
        reads_input=False,
    )
    _add_model_options(
        add_command("model", _model, "train, save and compare thrust models")
    )

    stream = add_command("stream", _stream, "process the live feed or landing files")
    stream.add_argument(
        "--job", required=True, choices=[*SIMPLE_STREAM_JOBS, "scoring", "ridge"]
    )
    stream.add_argument(
        "--model",
        metavar="PATH",
        help="score with this trained model, not the table of models",
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '10 seconds'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="split a backlog into batches of this size"
    )
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("features").add_argument
    add("--archive", action="store_true", help="read the archive instead of a delivery")
    add(
        "--lag",
        type=int,
        default=STANDARD_SPEC.lag,
        help="how many readings the thrust history goes back",
    )
    add(
        "--rolling-window",
        type=int,
        default=STANDARD_SPEC.rolling_window,
        help="readings in the rolling features",
    )
    add(
        "--max-runs",
        type=int,
        help="use only the first runs of each split, for a trial",
    )
    add(
        "--use-cache",
        action="store_true",
        help="start from saved features if they are complete",
    )
    add("--save-cache", action="store_true", help="save the features for later jobs")

    add = parser.add_argument_group("models").add_argument
    defaults = [trainer.kind for trainer in modelling.DEFAULT_TRAINERS]
    add(
        "--models",
        nargs="+",
        choices=[*MODEL_CLASSES, "all"],
        default=defaults,
        help="what to train",
    )
    add(
        "--load",
        nargs=2,
        action="append",
        default=[],
        metavar=("KIND", "PATH"),
        help="use a saved model",
    )
    add("--alpha", type=float, default=RidgeTrainer.alpha, help="ridge penalty")
    add(
        "--forest-trees",
        type=int,
        default=RandomForestTrainer.trees,
        help="trees in the forest",
    )
    add(
        "--forest-depth",
        type=int,
        default=RandomForestTrainer.max_depth,
        help="depth limit of a forest tree",
    )
    add(
        "--forest-share",
        type=float,
        default=RandomForestTrainer.sample_share,
        help="share of the rows for the forest",
    )
    add("--rounds", type=int, default=TreeSettings.rounds, help="most boosted trees")
    add(
        "--max-depth",
        type=int,
        default=TreeSettings.max_depth,
        help="depth limit of a boosted tree",
    )
    add(
        "--learning-rate",
        type=float,
        default=TreeSettings.learning_rate,
        help="shrinkage of a boosted tree",
    )
    add(
        "--min-leaf-rows",
        type=int,
        default=TreeSettings.min_leaf_rows,
        help="fewest rows in a boosted leaf",
    )
    add(
        "--l2-penalty",
        type=float,
        default=TreeSettings.l2_penalty,
        help="penalty on boosted leaf values",
    )
    add(
        "--no-early-stopping",
        action="store_true",
        help="grow all boosted trees, on all train rows",
    )
    add(
        "--bins",
        type=int,
        default=DEFAULT_BINS,
        help="bins per feature that trees may split between",
    )

    add = parser.add_argument_group("further steps").add_argument
    add(
        "--skip-charts",
        action="store_true",
        help="leave out the scatter sample and the example traces",
    )
    add(
        "--select-features",
        action="store_true",
        help="compare ways to choose or compress the features",
    )
    add(
        "--neighbours",
        action="store_true",
        help="rank mutual information by nearest neighbours, not bins",
    )
    add(
        "--tune",
        action="store_true",
        help="search the settings of the chosen ridge and boosting models",
    )
    add(
        "--sample-size",
        type=int,
        help="select and tune on this many rows instead of all",
    )
    add(
        "--test-sample-size",
        type=int,
        help="measure tuned models on this many test rows instead of all",
    )
