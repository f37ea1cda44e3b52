"""CLI for the Spark jobs: ``python -m walletlens --help``, or ``spark-submit walletlens/__main__.py``."""

from __future__ import annotations

import argparse
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from walletlens.errors import InputError, WalletLensError
from walletlens.operators import validation
from walletlens.plans.analytics import run_analytics, run_campaign_plan
from walletlens.plans.ingest import ingest_csv
from walletlens.plans.report import run_report
from walletlens.plans.scoring import run_scoring
from walletlens.plans.study import WalletStudy
from walletlens.session import start_session
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.files import load_source_table
from walletlens.sources.inputs import InputPaths, read_inputs
from walletlens.sources.releases import publish_release
from walletlens.sources.report_files import ReportPaths
from walletlens.sources.schemas import INPUT_SCHEMAS, PAYMENTS_SCHEMA
from walletlens.streaming.deliveries import TransactionStore
from walletlens.streaming.jobs import read_transaction_stream, create_stream_job
from walletlens.streaming.live_tables import LIVE_TABLES

_FORMATS = ("parquet", "csv")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its summary. Return exit code 1 on an input or data quality error."""
    options = _build_parser().parse_args(argv)
    try:
        summary_df = options.run(start_session(), options)
    except WalletLensError as error:
        print(error, file=sys.stderr)
        return 1
    summary_df.show(truncate=False, vertical=options.run is _analyze)
    return 0


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    study = _load_study(spark, options)
    if options.strict:
        validation.enforce_input_rules(study.inputs, study.lookups)
    return validation.validation_gate(study.inputs, study.lookups).orderBy(
        "check_order"
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths, settings = _resolve_campaign_inputs(spark, options)
    return run_analytics(
        spark,
        paths,
        options.output,
        settings,
        strict=options.strict,
        file_format=options.output_format,
    )


def _campaign(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths, settings = _resolve_campaign_inputs(spark, options)
    targets_df = run_campaign_plan(
        spark, paths, options.output, settings, options.output_format
    )
    return targets_df.groupBy("strategy_objective").count()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    scored_df = run_scoring(
        spark,
        options.models,
        _input_paths(options),
        options.output,
        options.output_format,
    )
    return scored_df.groupBy("cluster_segment", "is_new").count()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ingested_df = ingest_csv(
        spark,
        options.input,
        options.output,
        INPUT_SCHEMAS[options.table],
        strict=options.strict,
    )
    return ingested_df.selectExpr(
        "count_if(unfit_cells IS NULL) AS loaded", "count(unfit_cells) AS quarantined"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = ReportPaths(
        options.base, options.risk, options.cluster_matrix, options.input_format
    )
    report_kwargs = {
        "with_scorecard": options.scorecard,
        "numeric_outcomes": options.numeric_outcomes,
    }
    return run_report(
        spark, paths, options.output, options.output_format, **report_kwargs
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stream_df = read_transaction_stream(
        spark, _input_paths(options).transactions, options.input_format
    )
    job = create_stream_job(
        options.table, stream_df, _load_study(spark, options), options.output
    )
    job.start(options.every).awaitTermination()
    return job.current().groupBy().count()


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    study = _load_study(spark, options)
    store = TransactionStore(spark, options.output, study.lookups, study.settings)
    return store.merge(study.inputs.transactions).groupBy("change").count()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    module_name, _, query_name = options.name.partition(".")
    try:
        query = pkgutil.resolve_name(f"walletlens.queries.{module_name}:{query_name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not callable(query):
        raise InputError(f"There is no query {options.name}.")
    with publish_release(spark, options.output, options.output_format) as release:
        return release.write(query_name, query(spark, options.input))


def _input_paths(options: argparse.Namespace) -> InputPaths:
    path_overrides = {
        name: getattr(options, name) for name in INPUT_SCHEMAS if getattr(options, name)
    }
    default_paths = InputPaths.in_folder(options.input, options.input_format)
    return replace(
        default_paths, line_breaks=not options.no_line_breaks, **path_overrides
    )


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        focal_method=options.focal_method, fiscal_start_month=options.fiscal_start_month
    )


def _resolve_campaign_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[InputPaths, Settings]:
    """Return the input paths, including the playbook, and settings with a share column per payment method."""
    paths = replace(_input_paths(options), playbook=options.playbook)
    methods_df = load_source_table(
        spark, paths.payments, paths.file_format, PAYMENTS_SCHEMA
    ).select("payment_method")
    return paths, _settings(options).with_methods(
        method for (method,) in methods_df.dropna().distinct().collect()
    )


def _load_study(spark: SparkSession, options: argparse.Namespace) -> WalletStudy:
    return WalletStudy(read_inputs(spark, _input_paths(options)), _settings(options))


def _build_parser() -> argparse.ArgumentParser:
    format_args, input_args, settings_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    format_args.add_argument("--input-format", choices=_FORMATS, default="parquet")
    output_args.add_argument(
        "--output", required=True, help="folder that receives the results"
    )
    input_args.add_argument(
        "--input",
        default=".",
        help="folder with the input tables under their usual names",
    )
    for name in INPUT_SCHEMAS:
        input_args.add_argument(
            f"--{name}", help=f"path of the {name}, if not in the input folder"
        )
    input_args.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="split CSV files; no value spans lines",
    )
    settings_args.add_argument(
        "--focal-method",
        default=DEFAULT_SETTINGS.focal_method,
        help="the payment method being measured",
    )
    settings_args.add_argument(
        "--fiscal-start-month",
        type=int,
        choices=range(1, 13),
        default=DEFAULT_SETTINGS.fiscal_start_month,
    )

    parser = argparse.ArgumentParser(
        prog="walletlens", description="Share-of-wallet customer analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    job_args = (format_args, input_args, settings_args, output_args)
    validate = add_command(
        "validate",
        _validate,
        "run the twelve input checks",
        format_args,
        input_args,
        settings_args,
    )
    ingest = add_command(
        "ingest",
        _ingest,
        "type a CSV export, and quarantine its rows with unfit cells",
        output_args,
    )
    analyze = add_command(
        "analyze", _analyze, "publish shares, features, segments and risk", *job_args
    )
    campaign = add_command(
        "campaign",
        _campaign,
        "publish a ranked customer list for each objective",
        *job_args,
    )
    score = add_command(
        "score",
        _score,
        "segment and score a delivery with stored models",
        format_args,
        input_args,
        output_args,
    )
    report = add_command(
        "report",
        _report,
        "publish the tables behind the executive charts",
        format_args,
        output_args,
    )
    stream = add_command(
        "stream", _stream, "keep a table current as transaction files arrive", *job_args
    )
    add_command(
        "merge", _merge, "merge one load into the stored clean transactions", *job_args
    )
    query = add_command(
        "query", _query, "publish the result of one ready-made query", output_args
    )

    for subparser in (validate, ingest, analyze):
        subparser.add_argument(
            "--strict", action="store_true", help="stop at the first failed input check"
        )
    for publish_parser in (analyze, campaign, score, report, query):
        publish_parser.add_argument("--output-format", choices=_FORMATS, default="csv")
    for playbook_parser in (analyze, campaign):
        playbook_parser.add_argument(
            "--playbook", help="marketing's story, offer and objective per segment name"
        )
    ingest.add_argument("table", choices=INPUT_SCHEMAS)
    ingest.add_argument(
        "--input", required=True, help="CSV file or folder of CSV files"
    )
    score.add_argument(
        "--models",
        required=True,
        help="output folder of an earlier analyze or campaign run",
    )
    report.add_argument(
        "--scorecard",
        action="store_true",
        help="add ROC area and average precision by segment",
    )
    report.add_argument(
        "--numeric-outcomes",
        action="store_true",
        help="outcomes may be written like 1.0",
    )
    report.add_argument("--base", required=True, help="table with one row per customer")
    report.add_argument(
        "--risk", help="table with each customer's segment, cluster and risk score"
    )
    report.add_argument(
        "--cluster-matrix", help="cluster-by-feature matrix to use for the heatmap"
    )
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    query.add_argument(
        "name",
        help="module and function in walletlens.queries, such as shares.lifetime_sow",
    )
    query.add_argument(
        "--input",
        default=".",
        help="folder with the Parquet tables under their usual names",
    )
    return parser
