"""Command-line interface that exposes each built-in query as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.steps import SYSTEM_PREFIX
from wakeline.jobs import deadlines, dispatch, imports, serving, steering
from wakeline.jobs.mirror import Mirror
from wakeline.operators.links import step_census
from wakeline.queries.catalog import build_catalog
from wakeline.session import build_session
from wakeline.sources import files
from wakeline.sources.database import Database
from wakeline.sources.history import Workspace
from wakeline.sources.layout import Layout
from wakeline.sources.lookup_store import LookupStore
from wakeline.sources.streams import follow
from wakeline.streaming.relay import relay_requests


class _Pairs(argparse.Action):
    """Parse ``NAME=VALUE`` arguments into a dict, converting each value with ``const``."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            pairs = [pair.split("=", 1) for pair in values]
            setattr(
                namespace, self.dest, {name: self.const(value) for name, value in pairs}
            )
        except ValueError as error:
            raise argparse.ArgumentError(self, f"expected {self.metavar}") from error


def _pair(text: str) -> tuple[str, str]:
    old, new = text.split("=", 1)
    return old, new


# argparse settings by type annotation. Parameters of other types can only be set through the Python API.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "str | None": {"type": lambda text: text or None},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "timedelta": {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    "Sequence[str]": {"nargs": "*"},
    "Sequence[tuple[str, str]]": {"type": _pair, "nargs": "+", "metavar": "OLD=NEW"},
    "Mapping[str, str] | None": {
        "action": _Pairs,
        "nargs": "+",
        "const": str,
        "metavar": "NAME=COLUMN",
    },
    "Mapping[str, datetime]": {
        "action": _Pairs,
        "nargs": "+",
        "const": datetime.fromisoformat,
        "metavar": "ID=TIME",
    },
}
_HELP = {
    "source": "the folder that holds the tables",
    "target": "the folder for the tables that the job writes",
}


def _read_password(path: str | None) -> str | None:
    return Path(path).read_text().rstrip("\n") if path else None


def import_exports(
    spark: SparkSession, workflows_json: str, steps_csv: str, target: str
) -> DataFrame:
    """Load text exports into typed tables and quarantine malformed records."""
    return imports.import_report(
        imports.import_exports(spark, workflows_json, steps_csv, target)
    )


def import_database(
    spark: SparkSession,
    url: str,
    target: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
    step_prefix: str = SYSTEM_PREFIX,
    split_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import both history tables from the application database using parallel reads.

    ``columns`` maps Wakeline column names to the application's names where they differ.
    ``split_by`` maps each table to an indexed column used to partition the read.
    """
    layout = Layout(columns or {}, step_prefix)
    password = _read_password(password_file)
    database = Database(
        url, user, password, schema, connections, layout=layout, split_by=split_by or {}
    )
    return imports.import_report(imports.import_database(spark, database, target))


def follow_database(
    spark: SparkSession,
    url: str,
    target: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    longest_delay: timedelta = timedelta(hours=1),
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
    step_prefix: str = SYSTEM_PREFIX,
) -> DataFrame:
    """Incrementally refresh a mirror of the live application database and report the changes.

    The first run is a full load of both tables. ``longest_delay`` is the maximum lag from a row's timestamp to its commit.
    """
    layout = Layout(columns or {}, step_prefix)
    database = Database(
        url, user, _read_password(password_file), schema, connections, layout=layout
    )
    return Mirror(spark, database, target, longest_delay).refresh()


def reconcile_database(
    spark: SparkSession,
    url: str,
    target: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    keep_deleted: bool = False,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
    step_prefix: str = SYSTEM_PREFIX,
) -> DataFrame:
    """Reconcile a mirror with changes that follow_database misses: deletes, late commits and untracked updates.

    With ``keep_deleted``, rows deleted from the database are reported but retained in the mirror.
    """
    layout = Layout(columns or {}, step_prefix)
    database = Database(
        url, user, _read_password(password_file), schema, connections, layout=layout
    )
    return Mirror(spark, database, target).reconcile(keep_deleted)


def enqueue_in_database(
    spark: SparkSession,
    source: str,
    target: str,
    url: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enqueue the source's requests in the application database, deduplicated by ID, and return the new IDs."""
    database = Database(
        url,
        user,
        _read_password(password_file),
        schema,
        connections,
        layout=Layout(columns or {}),
    )
    workspace = Workspace(spark, source, target)
    return dispatch.enqueue_in_database(workspace, workspace.source.requests, database)


def relay_to_database(
    spark: SparkSession,
    source: str,
    target: str,
    inbox: str,
    url: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enqueue requests added to the inbox directory since the last run, skipping any previously used ID."""
    database = Database(
        url,
        user,
        _read_password(password_file),
        schema,
        connections,
        layout=Layout(columns or {}),
    )
    job = relay_requests(
        Workspace(spark, source, target),
        follow(spark, inbox, "dispatch_requests"),
        database,
    )
    job.catch_up()
    return job.result()


def steer_in_database(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    url: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply each new cancel or resume call in the source to the application database once."""
    database = Database(
        url,
        user,
        _read_password(password_file),
        schema,
        connections,
        layout=Layout(columns or {}),
    )
    workspace = Workspace(spark, source, target)
    return steering.steer_in_database(
        workspace, workspace.source.calls, database, run_id
    )


def expire_in_database(
    spark: SparkSession,
    source: str,
    target: str,
    now: datetime,
    url: str,
    user: str | None = None,
    password_file: str | None = None,
    schema: str = Database.schema,
    connections: int = Database.connections,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find workflows past a deadline in the source (e.g. a mirror) and cancel them in the application database."""
    database = Database(
        url,
        user,
        _read_password(password_file),
        schema,
        connections,
        layout=Layout(columns or {}),
    )
    return deadlines.expire_in_database(Workspace(spark, source, target), database, now)


def adopt_history(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Mapping[str, str] | None = None,
    step_prefix: str = SYSTEM_PREFIX,
) -> DataFrame:
    """Import Parquet tables that use an application's own column names and system step prefix."""
    history = imports.adopt_history(
        spark, source, target, Layout(columns or {}, step_prefix)
    )
    return step_census(history.workflows, history.steps)


def follow_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sync a lookup store with a history that jobs write to (e.g. a mirror) and report the action taken."""
    return spark.createDataFrame(
        [(serving.catch_up(Workspace(spark, source, target)),)], "store STRING"
    )


def read_workflow(
    spark: SparkSession, store: str, workflow_id: str, max_depth: int = 0
) -> DataFrame:
    """Read the steps of a workflow and its descendants, up to ``max_depth``, from a store built by build_lookup_store."""
    workflows_df, steps_df = LookupStore(spark, store).tree(workflow_id, max_depth)
    joined_df = workflows_df.select("workflow_id", "workflow_name", "status").join(
        steps_df, "workflow_id", "left"
    )
    return joined_df.orderBy("workflow_id", "function_id")


def _add_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            default = parameter.default
            # The default dates and renamings are only examples, so require explicit values for runs on real data.
            required = (
                default is parameter.empty
                or "datetime" in parameter.annotation
                or name == "renamings"
            )
            display_default = (
                default.total_seconds() if isinstance(default, timedelta) else default
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=_HELP.get(
                    name, None if required else f"default: {display_default}"
                ),
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )
    parser.set_defaults(query=query)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command against a workflow history."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Reports and jobs over workflow histories."
    )
    ingest_commands = [
        import_exports,
        import_database,
        follow_database,
        reconcile_database,
        adopt_history,
    ]
    writeback_commands = [
        enqueue_in_database,
        relay_to_database,
        steer_in_database,
        expire_in_database,
    ]
    run_command(
        parser,
        [
            *build_catalog().values(),
            *ingest_commands,
            *writeback_commands,
            follow_history,
            read_workflow,
        ],
        argv,
    )


def run_command(
    parser: argparse.ArgumentParser,
    queries: Iterable[Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Register each query as a subcommand and run the one selected by ``argv``."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in queries:
        name = query.__name__
        description = inspect.getdoc(query)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    spark = build_session()
    if output_path and files.exists(spark, output_path):
        parser.exit(1, f"wakeline: {output_path} exists already\n")
    try:
        result_df = query(spark, **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"wakeline: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
