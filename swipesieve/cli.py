"""The command line: the stages of a deployment, and the ready-made jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from swipesieve.csv_project import CsvProject
from swipesieve.deployment import Deployment
from swipesieve.errors import SwipesieveError
from swipesieve.models.experiment import new_run_id
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.registry import ModelRegistry
from swipesieve.models.training import Boosting
from swipesieve.plans.catalog import discover_jobs, get_summary
from swipesieve.schema import FRAUD_MODEL
from swipesieve.session import build_session
from swipesieve.sources.json_folders import RECORDS_PER_FILE
from swipesieve.sources.text_files import read_lines
from swipesieve.storage.folders import Folder, parquet_writer
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace
from swipesieve.watched_folder import WatchedFolder

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The library's own errors are reported in one line, with the exit status 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except SwipesieveError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def run(arguments: argparse.Namespace) -> None:
    """Run all stages, from CSV exports to gold. After a stop, run it again to resume."""
    deployment = _build_deployment(arguments)
    deployment.run(read_lines(deployment.workspace.spark, arguments.csv))


def load(arguments: argparse.Namespace) -> None:
    """Load CSV exports: half into bronze and silver, half into the landing folder. Later ones are appended."""
    deployment = _build_deployment(arguments)
    deployment.load(read_lines(deployment.workspace.spark, arguments.csv))


def features(arguments: argparse.Namespace) -> None:
    """Create the feature table from the silver features."""
    _build_deployment(arguments).build_features()


def train(arguments: argparse.Namespace) -> None:
    """Train a new model version on all labels so far, log its metrics and put it in Production."""
    _build_deployment(arguments).train(new_run_id(), with_streamed=True)


def stream(arguments: argparse.Namespace) -> None:
    """Stream new landing files into bronze, silver and the feature table."""
    if arguments.every:
        _build_deployment(arguments).stream_continuously(arguments.every)
    else:
        _build_deployment(arguments).stream()


def score(arguments: argparse.Namespace) -> None:
    """Score new label keys into gold."""
    _build_deployment(arguments).score(arguments.rescan)


def repair(arguments: argparse.Namespace) -> None:
    """Score again the gold rows whose features came after they were scored."""
    _build_deployment(arguments).repair()


def compact(arguments: argparse.Namespace) -> None:
    """Rewrite the small files that streams have left in the tables. Stop the streams first."""
    _build_deployment(arguments).compact()


def watch(arguments: argparse.Namespace) -> None:
    """Stream a JSON folder that another system fills into gold, under an inferred schema."""
    deployment = _build_deployment(arguments)
    models = Workspace.open(
        deployment.workspace.spark, arguments.models, f"{arguments.database}_models"
    )
    registry = ModelRegistry(models)
    watched = WatchedFolder(deployment.workspace, arguments.json, arguments.naming)
    if arguments.add_fields:
        watched.add_fields(arguments.add_fields)
    watched.run(
        lambda: registry.load(FRAUD_MODEL),
        replace(deployment.pace, every=arguments.every),
    )


def classify(arguments: argparse.Namespace) -> None:
    """Load CSV exports with columns of your own and score them into gold. The first one also trains the model."""
    deployment = _build_deployment(arguments)
    project = CsvProject(
        deployment.workspace,
        deployment.model,
        arguments.key,
        arguments.label,
        arguments.exclude,
        arguments.multi_line,
    )
    for path in arguments.csv:
        project.load(path, origin=path)
        project.train()
    _write_or_show(project.score().read(), arguments.output)


def sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement over a trained deployment's tables and its detect_anomaly function."""
    deployment = _build_deployment(arguments)
    deployment.expose_to_sql()
    _write_or_show(
        deployment.workspace.spark.sql(arguments.statement), arguments.output
    )


def teardown(arguments: argparse.Namespace) -> None:
    """Retire the deployment, so that the next run starts from nothing."""
    _build_deployment(arguments).tear_down()


def jobs(arguments: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in discover_jobs().items():
        print(f"{name:32}{get_summary(function)}")


def job(arguments: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    function = discover_jobs()[arguments.name]
    settings = dict(arguments.set)
    _, _, *known = inspect.signature(function).parameters
    adjustable = [name for name in known if name not in ("workspace", "pace")]
    if unknown := sorted(set(settings) - set(adjustable)):
        raise SwipesieveError(
            f"{arguments.name} has no setting {unknown[0]}; it has {', '.join(adjustable) or 'none'}"
        )
    spark = build_session(arguments.master)
    if "workspace" in known and arguments.workspace:
        settings["workspace"] = Workspace.open(
            spark, arguments.workspace, arguments.database
        )
    if "pace" in known and (arguments.files_per_batch or arguments.every):
        settings["pace"] = Pace(arguments.files_per_batch, every=arguments.every)
    _write_or_show(function(spark, arguments.data, **settings), arguments.output)


def _build_deployment(arguments: argparse.Namespace) -> Deployment:
    spark = build_session(arguments.master)
    workspace = Workspace.open(
        spark, arguments.workspace, arguments.database, dict(arguments.location)
    )
    model = ModelLifecycle(
        workspace,
        FRAUD_MODEL,
        Boosting(trees=arguments.trees, max_depth=arguments.max_depth),
    )
    pace = Pace.backlog(spark) if arguments.backlog else Pace(arguments.files_per_batch)
    deployment = Deployment(
        workspace, model, pace, None, arguments.records_per_file, arguments.exclude
    )
    return (
        replace(deployment, landing=Folder(spark, arguments.landing))
        if arguments.landing
        else deployment
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        parquet_writer(result).save(output)
    else:
        result.show(truncate=40)


def _setting(assignment: str) -> tuple[str, object]:
    """``name=value``, the value being JSON or else plain text."""
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swipesieve", description="Fraud scoring of card payments on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=get_summary(command), parents=options
        )
        added.set_defaults(command=command)
        return added

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    session.add_argument(
        "--database", default="fraud", help="the workspace's database (%(default)s)"
    )

    stage = argparse.ArgumentParser(add_help=False, parents=[session])
    stage.add_argument(
        "--workspace", required=True, help="the shared folder that holds the deployment"
    )
    stage.add_argument(
        "--landing", help="the JSON landing folder (inside the workspace)"
    )
    stage.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help="per landing file (%(default)s)",
    )
    stage.add_argument(
        "--files-per-batch",
        type=int,
        default=Pace.files_per_batch,
        help="of a stream (%(default)s)",
    )
    stage.add_argument(
        "--backlog",
        action="store_true",
        help="size stream batches to the cluster instead",
    )
    stage.add_argument(
        "--trees", type=int, default=Boosting.trees, help="of a new model (%(default)s)"
    )
    stage.add_argument(
        "--max-depth",
        type=int,
        default=Boosting.max_depth,
        help="of its trees (%(default)s)",
    )
    stage.add_argument(
        "--exclude",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a feature not to learn from",
    )
    stage.add_argument(
        "--location",
        type=_setting,
        action="append",
        default=[],
        metavar="TABLE=FOLDER",
        help="where to create a table",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is shown",
    )

    endless = argparse.ArgumentParser(add_help=False)
    endless.add_argument(
        "--every",
        help="keep streaming, and look for input at this interval, such as '10 seconds'",
    )

    for command in (run, load):
        add(command, stage).add_argument(
            "--csv", required=True, help="a header CSV file, or a folder of them"
        )
    add(features, stage)
    add(train, stage)
    add(stream, stage, endless)
    add(score, stage).add_argument(
        "--rescan", action="store_true", help="score all keys again"
    )
    add(repair, stage)
    add(compact, stage)
    watching = add(watch, stage, endless)
    watching.add_argument("--json", required=True, help="the folder of JSON lines")
    watching.add_argument(
        "--models",
        required=True,
        help="the workspace whose Production model scores the records",
    )
    watching.add_argument(
        "--naming",
        help="a regular expression for a file's landing time and number in its path",
    )
    watching.add_argument(
        "--add-fields",
        metavar="DDL",
        help="fields to add to the stored schema and to backfill",
    )
    own = add(classify, stage, result)
    own.add_argument(
        "--csv",
        required=True,
        action="append",
        help="a header CSV file or folder; may be repeated",
    )
    own.add_argument("--key", required=True, help="the column that identifies a record")
    own.add_argument(
        "--label", required=True, help="the column that is 1 for fraud and 0 otherwise"
    )
    own.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted cells"
    )
    add(sql, stage, result).add_argument("statement")
    add(teardown, stage)
    add(jobs)
    one_job = add(job, session, result, endless)
    one_job.add_argument(
        "name",
        choices=list(discover_jobs()),
        metavar="NAME",
        help="as listed by the command jobs",
    )
    one_job.add_argument("--data", required=True, help="the folder of input tables")
    one_job.add_argument(
        "--workspace",
        help="where the job keeps its tables (a new folder in spark.checkpoint.dir)",
    )
    one_job.add_argument(
        "--files-per-batch", type=int, help="of a stream (the job's own default)"
    )
    one_job.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting",
    )
    return parser
