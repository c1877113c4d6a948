"""Command-line interface. Run `python -m regionrisk COMMAND`, or pass the same arguments via `spark-submit`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from regionrisk.errors import InvalidInputError, RegionRiskError
from regionrisk.jobs import console, exports, release, uploads
from regionrisk.jobs.history import consolidate
from regionrisk.jobs.prepare import prepare, refresh_matrix
from regionrisk.jobs.reporting import ReportingStore, load_store
from regionrisk.jobs.returns import ReturnsStore
from regionrisk.jobs.train import export_risks, train
from regionrisk.jobs.upload_report import build_report_from_uploads
from regionrisk.operators.features import filter_detail_rows
from regionrisk.plans import all_queries
from regionrisk.session import build_session
from regionrisk.sources.counts import read_counts
from regionrisk.sources.inputs import read_registry
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.models import read_model
from regionrisk.sources.tables import SnapshotTable
from regionrisk.streaming.alerts import BandAlertStream
from regionrisk.streaming.matrix import HotspotStream, MatrixStream
from regionrisk.streaming.monthly import MonthlyCountStream
from regionrisk.streaming.requests import ProfileRequestStream
from regionrisk.streaming.state_risk import StateRiskStream

_SIMPLE_STREAMS = {
    "matrix": MatrixStream,
    "hotspots": HotspotStream,
    "monthly": MonthlyCountStream,
    "alerts": BandAlertStream,
}


def _prepare(spark: SparkSession, source: str, output: str) -> None:
    """Build the training matrix from wide or long counts in Parquet or CSV."""
    print(f"{prepare(spark, source, output)} districts written")


def _refresh(spark: SparkSession, source: str, delivery_id: str, table: str) -> None:
    """Add one delivery of counts to a stored matrix. Idempotent per delivery id."""
    refresh_matrix(read_counts(spark, source), delivery_id, table)


def _merge_returns(spark: SparkSession, source: str, store: str) -> None:
    """Merge a delivery of yearly returns into the table of current returns."""
    ReturnsStore(spark, store).merge(read_counts(spark, source))


def _check_uploads(spark: SparkSession, folder: str, output: str) -> None:
    """Validate a folder of CSV files and quarantine invalid lines."""
    uploads.validate_uploads(spark, folder, output).show(truncate=False)


def _ingest_uploads(spark: SparkSession, folder: str, table: str) -> None:
    """Load a folder of CSV files into the table of typed counts."""
    uploads.ingest_uploads(spark, folder, table)


def _prepare_uploads(spark: SparkSession, folder: str, output: str) -> None:
    """Build one training matrix from a folder of CSV files with differing headers."""
    print(f"matrix written to {uploads.prepare_from_uploads(spark, folder, output)}")


def _report_uploads(
    spark: SparkSession, folder: str, output: str, registry: str | None = None
) -> None:
    """Run the end-to-end pipeline from a folder of CSV files to the state risk report."""
    build_report_from_uploads(
        spark, folder, read_registry(spark, registry), output
    ).show(truncate=False)


def _read_records(spark: SparkSession, source: str, output: str) -> None:
    """Parse a CSV file or folder permissively, and quarantine unterminated and oversized records."""
    uploads.store_records(spark, source, output).groupBy("status").count().show()


def _consolidate(
    spark: SparkSession, returns: str, tallies: str, folder: str, output: str
) -> None:
    """Combine yearly returns, long tallies and a folder of CSV files into one history and training matrix."""
    consolidate(
        read_counts(spark, returns), read_counts(spark, tallies), folder, output
    )


def _train(spark: SparkSession, matrix: str, output: str) -> None:
    """Train the three-tier risk model on a stored matrix; save the model, the labels and the risk file."""
    train(spark, matrix, output)


def _score(spark: SparkSession, matrix: str, model: str, output: str) -> None:
    """Score a stored matrix with a saved model and write the risk file."""
    export_risks(read_matrix(spark, matrix), read_model(spark, model), output)


def _start(
    spark: SparkSession,
    role: str,
    shared: str,
    source: str | None = None,
    builds: str | None = None,
    store: str | None = None,
) -> None:
    """Start as `lead` or `follower`. With --store, also load the release into a reporting store."""
    current_release = release.start(spark, role, shared, source, builds)
    if store:
        current_release.load(store)
    print(f"current release: {current_release.folder}")


def _republish(spark: SparkSession, shared: str, source: str, delivery_id: str) -> None:
    """Add a delivery to the current release, retrain and publish the next release. Idempotent per delivery id."""
    _, published_release = release.republish(
        shared, read_counts(spark, source), delivery_id
    )
    print(f"release with this delivery: {published_release.folder}")


def _load(
    spark: SparkSession,
    store: str,
    matrix: str | None = None,
    risk_file: str | None = None,
    model: str | None = None,
) -> None:
    """Load a stored matrix, risk file and model into a reporting store."""
    load_store(spark, store, matrix, risk_file, model)


def _dashboard(
    spark: SparkSession, store: str, output: str, registry: str | None = None
) -> None:
    """Export the state report, the district rankings and the hierarchy of a reporting store as JSON."""
    exports.export_dashboard(
        ReportingStore.open(spark, store), read_registry(spark, registry), output
    )


def _profile(spark: SparkSession, store: str, state: str, district: str) -> None:
    """Print one district's stored risk level and features."""
    profile = ReportingStore.open(spark, store).profile(state, district)
    if profile is None:
        raise InvalidInputError(f"not found: {district} in {state}")
    print(json.dumps(profile, ensure_ascii=False))


def _sql(
    spark: SparkSession, source: str, statement: str, source_headers: bool = False
) -> None:
    """Register the counts as the `crimes` view, run a SELECT or a named report, and print the first 50 rows."""
    source_headers = source_headers or statement in console.REPORT_STATEMENTS
    console.register_crimes_view(
        filter_detail_rows(read_counts(spark, source)), source_headers
    )
    _print_statement_result(spark, statement)


def _view_uploads(
    spark: SparkSession, folder: str, output: str, statement: str | None = None
) -> None:
    """Publish CSV files with all their columns as the `crimes` view. With --statement, run a query or named report."""
    uploads.publish_source_view(spark, folder, output)
    if statement:
        _print_statement_result(spark, statement)


def _print_statement_result(spark: SparkSession, statement: str) -> None:
    result = console.run_statement(
        spark, console.REPORT_STATEMENTS.get(statement, statement)
    )
    if result.status != "ok":
        raise InvalidInputError(f"{result.status}: {result.message}")
    print(result.records)


def _stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    model: str | None = None,
    registry: str | None = None,
    store: str | None = None,
    once: bool = False,
) -> None:
    """Run the stream `matrix`, `hotspots`, `monthly`, `alerts`, `state-risk` (--model) or `requests` (--store)."""
    if job in _SIMPLE_STREAMS:
        stream = _SIMPLE_STREAMS[job](spark, output)
    elif job == "state-risk" and model:
        stream = StateRiskStream(
            spark, output, read_model(spark, model), read_registry(spark, registry)
        )
    elif job == "requests" and store:
        stream = ProfileRequestStream(
            spark, output, ReportingStore.open(spark, store).profiles()
        )
    else:
        raise InvalidInputError(f"cannot start {job}. {_stream.__doc__}")
    stream.start(inbox, available_now=once).awaitTermination()


def _query(
    spark: SparkSession, name: str, tables: str, save: str | None = None
) -> None:
    """Run a predefined query on a folder of input tables; show the first rows, or write the full result with --save."""
    queries = all_queries()
    if name not in queries:
        raise InvalidInputError(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, tables)
    if save:
        SnapshotTable(spark, save).replace(result_df)
    else:
        result_df.show()


_COMMANDS = {
    "prepare": _prepare,
    "refresh": _refresh,
    "merge-returns": _merge_returns,
    "check-uploads": _check_uploads,
    "ingest-uploads": _ingest_uploads,
    "prepare-uploads": _prepare_uploads,
    "report-uploads": _report_uploads,
    "view-uploads": _view_uploads,
    "read-records": _read_records,
    "consolidate": _consolidate,
    "train": _train,
    "score": _score,
    "start": _start,
    "republish": _republish,
    "load": _load,
    "dashboard": _dashboard,
    "profile": _profile,
    "sql": _sql,
    "stream": _stream,
    "query": _query,
}


def _parser() -> argparse.ArgumentParser:
    """Build the parser from handler signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        prog="regionrisk", description="District crime analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                action = "store_true" if parameter.default is False else "store"
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", action=action
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regionrisk").setLevel(logging.INFO)
    try:
        _COMMANDS[options.pop("command")](build_session(), **options)
    except RegionRiskError as error:
        print(f"regionrisk: {error}", file=sys.stderr)
        return 1
    return 0
