"""The command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom import catalog
from patentloom.functions.dates import ISO_DATE
from patentloom.jobs.batch import load_model, open_model, run_batch
from patentloom.jobs.delivered import load_deliveries
from patentloom.jobs.outputs import Outputs
from patentloom.jobs.panels import build_dashboard_tables
from patentloom.jobs.updates import current_model, update_model
from patentloom.model.corpus import TRIAL_ROW_LIMITS, Corpus
from patentloom.model.figures import Figures
from patentloom.model.stored import IncompleteLoadError
from patentloom.plans.rankings import summarize
from patentloom.plans.tables import run_sql
from patentloom.session import build_session
from patentloom.sources import published
from patentloom.sources.inputs import (
    TSV_FILES,
    MissingInputError,
    read_input,
    write_inputs,
)
from patentloom.sources.scratch import scratch_scope
from patentloom.sources.tsv import MalformedInputError, TsvFormat
from patentloom.streaming.base import read_record_stream
from patentloom.streaming.files import LiveDeliveries, read_line_stream
from patentloom.streaming.leaderboard import LiveCompanyLeaderboard
from patentloom.streaming.notices import LivePatentState, LiveWeeklyNotices
from patentloom.streaming.records import (
    LiveInventors,
    LiveRelationships,
    LiveYearlyTrends,
)

DELIVERIES = "deliveries"

# Per live table: its class, the landing folders that it follows and the tables it reads at rest.
STREAMS = {
    DELIVERIES: (LiveDeliveries, [DELIVERIES], []),
    "yearly_trends": (LiveYearlyTrends, ["raw_patents"], []),
    "inventors": (LiveInventors, ["raw_inventors"], ["raw_locations"]),
    "relationships": (LiveRelationships, ["raw_inventors", "raw_assignees"], []),
    "company_leaderboard": (
        LiveCompanyLeaderboard,
        ["raw_assignees"],
        ["raw_inventors"],
    ),
    "weekly_notices": (LiveWeeklyNotices, ["patent_updates"], []),
    "patent_state": (LivePatentState, ["patent_updates"], []),
}

WRITERS = {
    "csv": published.write_csv,
    "json": published.write_json,
    "parquet": published.write_parquet,
}


def batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the inputs, store the four tables and publish every report."""
    folder = options.output_dir
    run_batch(spark, _open_corpus(spark, options), folder, options.load_id).show(
        truncate=False
    )
    summarize(Figures.of(open_model(spark, folder))).show(truncate=False)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the inputs and store the four tables."""
    load_model(spark, _open_corpus(spark, options), options.output_dir, options.load_id)


def deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the four tables from delivered files of any layout, setting malformed lines aside."""
    locations = read_input(spark, options.data_dir, "raw_locations")
    stored = load_deliveries(
        spark, options.folder, locations, options.output_dir, options.strict
    )
    _write_or_show("rejected_lines", stored["rejected_lines"], options)


def convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the tab-separated inputs, uncleaned, as Parquet, which queries read much faster."""
    corpus = _open_corpus(spark, options)
    present = {
        table: rows
        for table in TSV_FILES
        if (rows := corpus.optional(table)) is not None
    }
    write_inputs(spark, options.output_dir, present)


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge update notices into the stored patents, and show how the yearly counts moved."""
    moved = update_model(spark, options.output_dir, spark.read.parquet(options.notices))
    _write_or_show("yearly_counts", moved.orderBy("year", ascending=False), options)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a SQL query over the four stored tables, updates included."""
    model = current_model(spark, options.output_dir)
    _write_or_show("answer", run_sql(spark, model, options.statement), options)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Derive the headline figures and the data of every chart from the published files."""
    for name, table in build_dashboard_tables(
        Outputs(spark, options.output_dir)
    ).items():
        _write_or_show(name, table, options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query or job by name."""
    result = catalog.queries()[options.name](
        spark, options.data_dir, **dict(options.set)
    )
    _write_or_show(options.name, result, options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in the subfolders of a landing folder."""
    live_table, followed, at_rest = STREAMS[options.name]
    if at_rest and not options.data_dir:
        raise MissingInputError(
            f"{options.name} needs --data-dir, for {', '.join(at_rest)}"
        )

    def follow(name: str) -> DataFrame:
        landing = f"{options.landing_dir}/{name}"
        if name == DELIVERIES:
            return read_line_stream(spark, landing)
        return read_record_stream(spark, landing, name)

    folder = f"{options.output_dir}/{options.name}"
    live = live_table(spark, folder, options.interval, options.state_partitions)
    tables = [read_input(spark, options.data_dir, table) for table in at_rest]
    live.start(*map(follow, followed), *tables).awaitTermination()
    _write_or_show(options.name, live.read(), options)


def _open_corpus(spark: SparkSession, options: argparse.Namespace) -> Corpus:
    tsv_format = TsvFormat(null_tokens=tuple(options.null_token))
    corpus = Corpus.open(spark, options.data_dir, tsv_format, options.date_pattern)
    if options.company_name_column:
        corpus = corpus.with_company_names_from(options.company_name_column)
    return corpus.heads(TRIAL_ROW_LIMITS) if options.trial else corpus


def _write_or_show(name: str, result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        WRITERS[options.format](result, f"{options.save}/{name}")
    else:
        print(name)
        result.show(options.rows, truncate=60)


def _parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE, where a value that is not JSON is taken as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_query_list() -> str:
    entries = []
    for name, function in catalog.queries().items():
        optional = list(inspect.signature(function).parameters.values())[2:]
        defaults = " ".join(
            f"[{parameter.name}={parameter.default}]" for parameter in optional
        )
        entries.append(f"  {name} {defaults}\n      {catalog.summary(function)}")
    return "queries:\n" + "\n".join(entries)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "data_dir", help="folder with the tab-separated files or raw tables"
    )
    inputs.add_argument("output_dir")
    inputs.add_argument(
        "--trial", action="store_true", help="use only the first rows of inputs"
    )
    inputs.add_argument(
        "--null-token", action="append", default=[], help="text to read as missing"
    )
    inputs.add_argument("--date-pattern", default=ISO_DATE, help="default: %(default)s")
    inputs.add_argument("--company-name-column", help="default: found by its header")

    restart = argparse.ArgumentParser(add_help=False)
    restart.add_argument("--load-id", help="resumes a stopped load of the same id")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--rows", type=int, default=20, help="rows to show; default: %(default)s"
    )
    result.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a subfolder here"
    )
    result.add_argument(
        "--format", choices=WRITERS, default="csv", help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent analytics on Spark."
    )
    parser.add_argument("--master", help="default: that of spark-submit, or local")
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark; default: %(default)s"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **extra
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
            **extra,
        )
        added.set_defaults(run=run)
        return added

    command(batch, inputs, restart)
    command(load, inputs, restart)
    command(convert, inputs)
    command(dashboard, result).add_argument(
        "output_dir", help="output folder of a batch"
    )

    added = command(deliveries, result)
    added.add_argument("folder", help="files named patent_*, inventor_* and assignee_*")
    added.add_argument("data_dir", help="folder with the locations")
    added.add_argument("output_dir")
    added.add_argument(
        "--strict", action="store_true", help="stop at a malformed line instead"
    )

    added = command(update, result)
    added.add_argument("notices", help="Parquet table of notices")
    added.add_argument("output_dir", help="output folder of a batch or a load")

    added = command(sql, result)
    added.add_argument("output_dir", help="output folder of a batch or a load")
    added.add_argument("statement")

    added = command(
        query,
        result,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    added.add_argument("name", choices=catalog.queries(), metavar="name")
    added.add_argument("data_dir")
    added.add_argument(
        "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE"
    )

    added = command(stream, result)
    added.add_argument("name", choices=STREAMS)
    added.add_argument("landing_dir")
    added.add_argument("output_dir")
    added.add_argument(
        "--data-dir", help="folder with the tables that are read at rest"
    )
    added.add_argument(
        "--interval", help="keep running at this pace, such as '5 minutes'"
    )
    added.add_argument("--state-partitions", type=int, help="fixed by the first start")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except (MissingInputError, MalformedInputError, IncompleteLoadError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
