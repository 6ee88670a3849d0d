"""Command-line interface. Paths may be local or any URI that Spark can access."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from hamsieve.config import Config
from hamsieve.errors import ConfigError, HamsieveError
from hamsieve.operators.preparation import TextPreparer
from hamsieve.plans.exploration import explore
from hamsieve.plans.exploratory_model import fit_exploratory_model
from hamsieve.plans.ingestion import SOURCE_FORMATS, load_export
from hamsieve.plans.scoring import score_feed
from hamsieve.plans.workflow import EVALUATION, STAGES, Workflow
from hamsieve.session import build_session
from hamsieve.sources.schemas import TABLES
from hamsieve.sources.stop_words import WIDE, load_stop_words
from hamsieve.sources.tables import repartition_if_needed
from hamsieve.streaming import messages, statistics
from hamsieve.streaming.connectors import read_parquet_stream

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each streaming job to the table that defines its input schema.
STREAM_INPUTS = {
    "preprocess": "sms_feed",
    "score": "sms_feed",
    "upsert": "sms_feed",
    "pattern-rates": "sms_feed",
    "term-statistics": "sms_prepared",
    "binary-metrics": "prediction_log",
}


def _parse_setting(assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def run_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all five stages or a subset, skipping those that are up to date."""
    config = Config.from_file(args.params) if args.params else Config()
    for name, value in args.set:
        config = config.overridden(name, value)
    workflow = Workflow(
        spark, args.source, args.output, config, args.stop_words, args.format
    )
    statuses = workflow.run(args.stage or STAGES)
    for stage, status in statuses.items():
        print(f"{stage}: {status}")
    if EVALUATION in statuses:
        workflow.results().show(truncate=False, vertical=True)
    if args.export_filter:
        model_name, filter_dir = args.export_filter
        workflow.spam_filter(model_name).save(spark, filter_dir)


def explore_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write exploratory reports comparing ham and spam."""
    export_df = load_export(spark, args.source, args.format, args.output)
    overview_df = explore(
        export_df, load_stop_words(spark, args.stop_words), args.output
    )
    overview_df.show(truncate=80, vertical=True)
    if args.first_model:
        stop_words = load_stop_words(spark, args.stop_words, WIDE)
        fit_exploratory_model(
            repartition_if_needed(export_df), stop_words, f"{args.output}/first_model"
        )


def score_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify a table of message deliveries with a saved spam filter."""
    feed_df = spark.read.schema(TABLES["sms_feed"]).parquet(args.source)
    score_feed(feed_df, args.filter, f"{args.output}/scores").groupBy(
        "predicted_class"
    ).count().show()


def _get_required_option(args: argparse.Namespace, option: str) -> str:
    if not getattr(args, option):
        raise ConfigError(f"the job {args.job} needs --{option}")
    return getattr(args, option)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from new Parquet files in a directory."""
    stream_df = read_parquet_stream(
        spark, args.source, STREAM_INPUTS[args.job], args.files_per_batch
    )
    sink_options = {"folder": args.output, "interval": args.interval}
    match args.job:
        case "preprocess":
            preparer = TextPreparer(load_stop_words(spark, args.stop_words))
            query = messages.start_preprocessing(stream_df, preparer, **sink_options)
        case "score":
            query = messages.start_scoring(
                stream_df, _get_required_option(args, "filter"), **sink_options
            )
        case "upsert":
            export_df = load_export(
                spark, _get_required_option(args, "export"), "parquet", args.output
            )
            query = messages.start_upserting(stream_df, export_df, **sink_options)
        case "pattern-rates":
            query = statistics.start_pattern_rates(stream_df, **sink_options)
        case "term-statistics":
            query = statistics.start_term_statistics(stream_df, **sink_options)
        case _:
            query = statistics.start_binary_metrics(stream_df, **sink_options)
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="hamsieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="set a Spark property",
    )
    parser.add_argument("--log-file", help="also write the log to this local file")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_subcommand(
        name: str, command: Command, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_subcommand("run", run_stages, "the labelled export")
    run_parser.add_argument("--params", help="local JSON or YAML parameter file")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="change one setting, such as data_ingestion.test_size=0.3",
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this stage"
    )
    run_parser.add_argument(
        "--export-filter",
        nargs=2,
        metavar=("MODEL", "FOLDER"),
        help="save a trained model as a filter that reads raw text",
    )

    explore_parser = add_subcommand("explore", explore_export, "the labelled export")
    explore_parser.add_argument(
        "--first-model", action="store_true", help="also fit a quick model"
    )

    score_parser = add_subcommand(
        "score", score_messages, "Parquet table of deliveries"
    )
    score_parser.add_argument(
        "--filter", required=True, help="folder of a saved filter"
    )

    stream_parser = add_subcommand("stream", run_stream, "folder in which files arrive")
    stream_parser.add_argument("--job", required=True, choices=STREAM_INPUTS)
    stream_parser.add_argument(
        "--filter", help="folder of a saved filter, for the job score"
    )
    stream_parser.add_argument(
        "--export", help="table to start from, for the job upsert"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    for command_parser in (run_parser, explore_parser):
        command_parser.add_argument(
            "--format", choices=SOURCE_FORMATS, default="parquet"
        )
    for command_parser in (run_parser, explore_parser, stream_parser):
        command_parser.add_argument(
            "--stop-words", help="Parquet table; by default a built-in list"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("hamsieve").setLevel(logging.INFO)
    spark_conf = {
        key: value for key, _, value in (entry.partition("=") for entry in args.conf)
    }
    try:
        args.command(build_session(master=args.master, settings=spark_conf), args)
    except HamsieveError as error:
        logger.error("%s", error)
        return 1
    return 0
