"""Command-line interface for running experiment stages, streaming jobs and individual queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rebuy import schemas
from rebuy.learning.folds import materialize_by_cutoff
from rebuy.plans import experiment, exports, modelling, reports, serving
from rebuy.plans.ingest import (
    import_csv_records,
    import_workbooks,
    load_or_build_clean_lines,
    merge_changes,
)
from rebuy.plans.panel import refresh_panel, stored_panel
from rebuy.plans.workspace import Settings, Workspace, WorkspaceError
from rebuy.queries import features, ingest, models, profiles, scores, streams
from rebuy.session import build_session
from rebuy.sources.csv_records import read_csv_folder
from rebuy.sources.tables import read_raw_lines
from rebuy.sources.workbooks import read_workbook_folder
from rebuy.streaming.alerts import LapseAlerts
from rebuy.streaming.customers import CustomerState, MonthEndRfm
from rebuy.streaming.jobs import read_parquet_stream
from rebuy.streaming.lines import CleanLines, InvoiceUpserts
from rebuy.streaming.scores import ScoreConversions, ScoreMonitor, ScoreRequests

_SETTINGS = ("observation_days", "horizon_days", "embargo_days", "min_train_cutoffs")


def _invoice_upserts(spark: SparkSession, folder: str) -> InvoiceUpserts:
    return InvoiceUpserts(Workspace(spark, folder))


def _score_requests(spark: SparkSession, folder: str) -> ScoreRequests:
    workspace = Workspace(spark, folder)
    return ScoreRequests(
        spark,
        f"{folder}/score_requests",
        workspace.panel.read(),
        workspace.final_model.read(),
    )


# Streaming job name -> (job factory, input stream schemas).
_STREAMS = {
    "invoice-upserts": (_invoice_upserts, [schemas.INVOICE_CHANGES]),
    "score-requests": (_score_requests, [schemas.SCORING_REQUESTS]),
    "clean-lines": (CleanLines, [schemas.RAW_LINES]),
    "customer-state": (CustomerState, [schemas.RAW_LINES]),
    "month-end-rfm": (MonthEndRfm, [schemas.RAW_LINES]),
    "lapse-alerts": (LapseAlerts, [schemas.RAW_LINES]),
    "score-conversions": (
        ScoreConversions,
        [schemas.CUSTOMER_SCORES, schemas.RAW_LINES],
    ),
    "score-monitor": (ScoreMonitor, [schemas.LABELLED_SCORES]),
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``rebuy.queries``, keyed by name."""
    return {
        name: query
        for module in (ingest, features, profiles, scores, models, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    def load_raw_lines(workspace: Workspace) -> DataFrame:
        if args.workbooks:
            return import_workbooks(
                workspace, read_workbook_folder(spark, args.workbooks)
            )
        if args.csv:
            import_csv_records(workspace, read_csv_folder(spark, args.csv))
            return workspace.accepted_records.read()
        return read_raw_lines(spark, args.lines)

    has_source = args.workbooks or args.csv or args.lines
    settings = Settings(**{name: getattr(args, name) for name in _SETTINGS})
    return Workspace(
        spark, args.workspace, load_raw_lines if has_source else None, settings
    )


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    workspace = _build_workspace(spark, args)
    match args.command:
        case "run":
            return experiment.run_experiment(workspace)
        case "resume":
            return experiment.resume_experiment(workspace)
        case "clean":
            return load_or_build_clean_lines(workspace, args.force)
        case "panel":
            return stored_panel(workspace, args.force)
        case "backtest":
            return modelling.run_backtest(workspace)
        case "reports":
            return reports.run_reports(workspace)
        case "holdout":
            return modelling.run_holdout(
                workspace, materialize_by_cutoff(stored_panel(workspace))
            )[0]
        case "forecast":
            panel = materialize_by_cutoff(stored_panel(workspace))
            return modelling.run_forecast(
                workspace, load_or_build_clean_lines(workspace), panel
            )
        case "retrain":
            if not workspace.serving_model.exists():
                serving.bootstrap_serving_model(workspace)
            return serving.retrain_and_promote(workspace)
        case "export":
            paths = {name: f"{args.target}/{name}" for name in args.outputs}
            exports.export_outputs(workspace, paths)
            return reduce(
                DataFrame.unionByName,
                [exports.describe_export(spark, *export) for export in paths.items()],
            )
        case _:
            merge_changes(
                workspace,
                spark.read.schema(schemas.INVOICE_CHANGES).parquet(args.changes),
            )
            return refresh_panel(workspace)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_factory, input_schemas = _STREAMS[args.job]
    if len(args.inboxes) != len(input_schemas):
        raise SystemExit(f"{args.job} reads {len(input_schemas)} inbox folder(s).")
    job = job_factory(spark, args.folder)
    input_streams = [
        read_parquet_stream(spark, folder, schema)
        for folder, schema in zip(args.inboxes, input_schemas)
    ]
    if args.every:
        job.start(*input_streams, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(*input_streams)
    return job.result()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = get_available_queries()[args.name](spark, args.data)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rebuy", description="Repeat-purchase analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_stage(name: str, help_text: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(action=_run_stage)
        command.add_argument(
            "workspace", help="folder that holds the outputs of all stages"
        )
        source_group = command.add_mutually_exclusive_group()
        source_group.add_argument(
            "--workbooks", help="folder of XLSX files with raw lines"
        )
        source_group.add_argument("--csv", help="folder of CSV files with raw lines")
        source_group.add_argument("--lines", help="Parquet table of raw lines")
        for setting in _SETTINGS:
            default = getattr(Settings(), setting)
            command.add_argument(
                f"--{setting.replace('_', '-')}",
                type=int,
                default=default,
                help=f"default {default}",
            )
        return command

    add_stage("run", "run all stages, reusing only a finished cleaned table")
    add_stage("resume", "finish a stopped run")
    add_stage("clean", "store the cleaned lines").add_argument(
        "--force", action="store_true", help="rebuild them"
    )
    add_stage("panel", "store the training panel").add_argument(
        "--force", action="store_true", help="rebuild it"
    )
    add_stage("backtest", "backtest the three classifiers and save the winner")
    add_stage("reports", "store the baseline, importance and segment reports")
    add_stage("holdout", "compare the classifiers on the latest month-end")
    add_stage("forecast", "score today's active customers")
    add_stage("merge", "merge invoice changes and refresh the panel").add_argument(
        "changes", help="Parquet change feed"
    )
    add_stage(
        "retrain",
        "retrain, promote a model that beats the serving one, and score today's customers",
    )
    export = add_stage("export", "copy stored outputs to plain Parquet and CSV folders")
    export.add_argument("target", help="folder that gets one sub-folder per output")
    export.add_argument(
        "--outputs",
        nargs="+",
        choices=exports.OUTPUTS,
        default=exports.OUTPUTS,
        help="default all",
    )

    stream = subparsers.add_parser(
        "stream", help="work off the files that have arrived for a streaming job"
    )
    stream.set_defaults(action=_run_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "folder",
        help="folder for result and checkpoint; the workspace for the first two jobs",
    )
    stream.add_argument(
        "inboxes",
        nargs="+",
        help="folders where Parquet files arrive; scores before lines",
    )
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )

    query = subparsers.add_parser("query", help="run one ready-made query")
    query.set_defaults(action=_run_query)
    query.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data", help="folder of the input tables")
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(build_session(), args).show(30, truncate=False)
    except (WorkspaceError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"rebuy: {exc}") from exc
