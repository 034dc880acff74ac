"""Run the lakehouse's jobs. Every command prints its result as JSON lines."""

from __future__ import annotations

import argparse
import json
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.domain import DEFAULT_CATALOGUE
from ticketlake.models import word_vectors
from ticketlake.models.classifiers import TFIDF_VERSION
from ticketlake.models.keywords import DEFAULT_RULES, Rules
from ticketlake.operators.dashboard import Selection
from ticketlake.operators.emails import deduplicate_emails, flatten
from ticketlake.plans import (
    dimensions,
    layout,
    learning,
    quality,
    reports,
    serving,
    sla,
    training,
)
from ticketlake.plans import gold as gold_job
from ticketlake.plans.bronze import raw_to_bronze
from ticketlake.plans.classification import run_classification
from ticketlake.plans.emails import run_email_flow
from ticketlake.plans.flow import run_flow
from ticketlake.plans.identity import canonicalise_ids
from ticketlake.plans.landing import land as land_lines
from ticketlake.plans.layout import Lake
from ticketlake.plans.lifecycle import read_catalogue_file, seed_catalogue
from ticketlake.plans.places import geocode_tickets
from ticketlake.plans.registry import DEFAULT_OPERATOR
from ticketlake.plans.silver import bronze_to_silver
from ticketlake.session import get_session
from ticketlake.sources import files
from ticketlake.sources.datasets import FORMAT_OPTIONS, IncompleteDatasetError
from ticketlake.sources.emails import read_emails
from ticketlake.sources.jdbc import Database
from ticketlake.sources.store import Store
from ticketlake.streaming.flow import run_streams

Command = Callable[[SparkSession, Lake, Namespace], Any]

OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"help": "file, folder or glob to read"},
    "output": {"help": "new folder to write"},
    "run-id": {"help": "names the run's own folders"},
    "day": {"type": date.fromisoformat, "help": "day of delivery (default: today)"},
    "source": {"help": "feed that delivered the lines (default: mixed)"},
    "format": {"choices": ["parquet", "json"], "default": "parquet"},
    "gazetteer": {"help": "sheet of municipalities, as CSV or Parquet"},
    "executed-by": {"default": DEFAULT_OPERATOR},
    "seed": {"type": int, "help": "noted in the run registry"},
    "no-landing": {"action": "store_true", "help": "keep no copy of the raw lines"},
    "no-load": {"action": "store_true", "help": "stop after Gold"},
    "gate": {"action": "store_true", "help": "stop if a critical check fails"},
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "types": {"nargs": "*", "default": ()},
    "channels": {"nargs": "*", "default": ()},
    "departments": {"nargs": "*", "default": ()},
    "priorities": {
        "nargs": "*",
        "default": (),
        "help": "for period_kpis and municipality_map",
    },
    "states": {"help": "JSON file with a new version of the state catalogue"},
    "against": {
        "default": DEFAULT_CATALOGUE.version,
        "help": "stored version of the catalogue to compare with",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "moment at which the clocks are read (default: now)",
    },
    "directory": {
        "help": "Parquet table with the names of places, services and documents"
    },
    "analysis": {"choices": list(reports.ANALYSES)},
    "rules": {
        "help": "JSON file with the version, types and priorities of keyword rules"
    },
    "parameters": {
        "type": json.loads,
        "default": {},
        "help": "JSON object with the values of the :name markers",
    },
    "name": {"choices": [*reports.REPORTS, *reports.MAPS]},
    "query": {"help": "Spark SQL over the published views"},
    "interval": {"help": "such as '1 minute' (default: stop when the files are done)"},
    "url": {"help": "JDBC address; credentials come from JDBC_USER and JDBC_PASSWORD"},
}

COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def command(required: str = "", optional: str = "") -> Callable[[Command], Command]:
    """Register a function as a CLI subcommand. Both arguments are space-separated keys of ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__] = (handler, required.split(), optional.split())
        return handler

    return register


def _load_geo_dimension(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        dimensions.read_geo_dimension(spark, args.gazetteer) if args.gazetteer else None
    )


def _load_entity_names(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schemas.ENTITY_NAMES).parquet(args.directory)
        if args.directory
        else None
    )


def _write_or_return_result(answer: DataFrame, output: str | None) -> Any:
    """Write the DataFrame to ``output`` as Parquet and return its location, or return the DataFrame if unset."""
    if not output:
        return answer
    answer.write.parquet(output)
    return {"output": output}


@command(
    "input", "run-id day gazetteer no-landing no-load gate states executed-by seed"
)
def flow(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Run the end-to-end pipeline on raw input, or resume an interrupted run."""
    return run_flow(
        spark,
        args.input,
        lake,
        args.run_id,
        args.day,
        land_raw=not args.no_landing,
        load=not args.no_load,
        gate=args.gate,
        catalogue=read_catalogue_file(spark, args.states) if args.states else None,
        geo_dimension=_load_geo_dimension(spark, args),
        executed_by=args.executed_by,
        seed=args.seed,
    )


@command("input run-id", "day source")
def land(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Copy raw lines unchanged into the raw zone."""
    return land_lines(spark, args.input, lake.raw, args.run_id, args.day, args.source)


@command("input run-id")
def bronze(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Write valid events to Bronze and quarantine invalid records."""
    return raw_to_bronze(spark, args.input, lake.bronze, lake.quarantine, args.run_id)


@command("run-id")
def relink(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Normalize a run's IDs to canonical UUIDs, and quarantine events with invalid IDs or no matching ticket."""
    return (
        canonicalise_ids(spark, lake.bronze, lake.quarantine, args.run_id)
        .groupBy("outcome")
        .count()
    )


@command("run-id", "format")
def silver(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Split a run's events into tickets, messages, status changes, predictions and attachments."""
    datasets = (*layout.SILVER, layout.SILVER_ATTACHMENTS)
    return bronze_to_silver(
        spark, lake.bronze, lake.silver, args.run_id, args.format, datasets
    )


@command("run-id", "format")
def gold(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Build the eight KPI tables from a run's tickets."""
    return gold_job.silver_to_gold(
        spark, lake.silver, lake.gold, args.run_id, args.format
    )


@command("run-id", "gazetteer executed-by")
def load(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Merge a run's Silver and Gold data into the serving tables."""
    paths = (lake.silver, lake.gold, lake.serving, lake.quarantine)
    load_stats = serving.load_serving(
        spark, *paths, args.run_id, _load_geo_dimension(spark, args), args.executed_by
    )
    return {name: asdict(counts) for name, counts in load_stats.items()}


@command("run-id first-day last-day")
def backfill(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Recompute Gold for a date range from all serving tickets; load the run to publish it."""
    tickets_df = Store(spark, lake.serving).read(layout.TICKETS).drop("region_name")
    return gold_job.backfill(
        tickets_df, lake.gold, args.run_id, args.first_day, args.last_day
    )


@command("run-id", "gazetteer")
def check(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Run data quality checks on a run's Silver and Gold data, and exit with status 1 if a critical check fails."""
    results = quality.check_run(
        spark, lake, args.run_id, _load_geo_dimension(spark, args)
    )
    _print_result(results)
    quality.require_passed(results)


@command("run-id")
def manifest(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Write a manifest with the row counts and content checksums of a run's Silver and Gold data."""
    return quality.write_run_manifest(spark, lake, args.run_id)


@command("run-id")
def standings(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Write each serving ticket's SLA status, now and at each status change, using the latest state catalogue."""
    store = Store(spark, lake.serving)
    catalogue = seed_catalogue(store)
    snapshot = store.snapshot()
    input_dfs = (snapshot.read(layout.TICKETS), snapshot.read(layout.STATUS_EVENTS))
    sla.write_sla_statuses(*input_dfs, lake.gold, args.run_id, catalogue)
    return (
        sla.write_snapshot(*input_dfs, lake.gold, args.run_id, catalogue=catalogue)
        .groupBy("sla_status")
        .count()
    )


@command("states run-id", "against as-of")
def restate(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Store a new state catalogue, recompute all serving tickets' SLA clocks with it, and count SLA status changes."""
    store = Store(spark, lake.serving)
    seed_catalogue(store)
    version = seed_catalogue(store, read_catalogue_file(spark, args.states)).version
    snapshot = store.snapshot()
    input_dfs = (snapshot.read(layout.TICKETS), snapshot.read(layout.STATUS_EVENTS))
    sla.restate(*input_dfs, lake, args.against, version, args.as_of, args.run_id)
    return sla.restatements_dataset(version).read(spark, lake.reports, args.run_id)


@command("run-id gazetteer")
def places(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Geocode a run's tickets that have an invalid city code, and print the coverage before and after."""
    tickets_df = layout.SILVER_TICKETS.read(spark, lake.silver, args.run_id)
    return geocode_tickets(
        tickets_df, _load_geo_dimension(spark, args), lake, args.run_id
    )[1]


@command("analysis", "output")
def analyse(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Run one of the statistical analyses over all serving tickets."""
    return _write_or_return_result(
        reports.ANALYSES[args.analysis](Store(spark, lake.serving).snapshot()),
        args.output,
    )


@command(
    "name", "first-day last-day types channels departments priorities gazetteer output"
)
def report(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Run a dashboard report with the given filters."""
    filters = Selection(
        args.first_day,
        args.last_day,
        args.types,
        args.channels,
        args.departments,
        args.priorities,
    )
    report_df = reports.report(
        Store(spark, lake.serving), args.name, filters, _load_geo_dimension(spark, args)
    )
    return _write_or_return_result(report_df, args.output)


@command("query", "parameters output")
def sql(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Query the five serving views."""
    result_df = serving.query_views(
        Store(spark, lake.serving), args.query, args.parameters
    )
    return _write_or_return_result(result_df, args.output)


@command("url")
def export(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Merge the serving tables into a SQL database."""
    credentials = {
        key: value
        for key in ("user", "password")
        if (value := os.getenv(f"JDBC_{key.upper()}"))
    }
    snapshot = Store(spark, lake.serving).snapshot()
    Database(spark, args.url, credentials).load(
        {table: snapshot.read(table) for table in serving.ALL_TABLES}
    )
    return {"tables": [table.name for table in serving.ALL_TABLES]}


@command()
def catalogues(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Seed the dimension tables and reset the statutory SLA deadlines to their baseline."""
    store = Store(spark, lake.serving)
    dimensions.seed_dimensions(store)
    dimensions.reset_to_baseline(store)
    return {table.name: store.read(table).count() for table in dimensions.SEED_ROWS}


@command("gazetteer output")
def geography(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Build the geography dimension from a gazetteer and export it as CSV."""
    return {
        "rows": dimensions.export_geo_dimension(
            spark, args.gazetteer, args.output
        ).count()
    }


@command("input run-id", "format gate directory")
def emails(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Run the email pipeline, from fetched emails to daily KPIs per tenant."""
    snapshot = Store(spark, lake.serving).snapshot()
    emails_df = read_emails(spark, args.input, args.format)
    serving_dfs = (snapshot.read(layout.MESSAGES), snapshot.read(layout.TICKETS))
    entity_names_df = _load_entity_names(spark, args)
    return run_email_flow(
        emails_df,
        *serving_dfs,
        lake,
        args.run_id,
        strict=args.gate,
        entity_names=entity_names_df,
    )


@command("input directory run-id", "format output")
def tagger(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Train and save a place tagger on fetched emails, and list the places missing from the entity directory."""
    deduplicated_df = deduplicate_emails(
        flatten(read_emails(spark, args.input, args.format))
    )
    tags_df = learning.tag_places(
        deduplicated_df, _load_entity_names(spark, args), lake.models, args.run_id
    )
    return _write_or_return_result(learning.suggest_places(tags_df), args.output)


@command("input run-id")
def embed(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Train word vectors on requests and serving messages, store the embeddings, and print held-out scores."""
    requests_df = spark.read.schema(schemas.REQUEST_TEXTS).parquet(args.input)
    learning.train_ticket_embeddings(
        requests_df, Store(spark, lake.serving).read(layout.MESSAGES), lake, args.run_id
    )
    return training.read_scores(
        spark, lake.models, word_vectors.MODEL_VERSION, args.run_id
    )


@command("input run-id", "rules")
def classify(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Classify a batch of tickets with keyword rules, and print the daily metrics."""
    if args.rules and not files.exists(spark, args.rules):
        raise FileNotFoundError(args.rules)
    rules = Rules(**files.read_json(spark, args.rules)) if args.rules else DEFAULT_RULES
    return run_classification(spark, args.input, lake, args.run_id, rules)


@command("input run-id")
def train(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Train and save the text classifiers on labelled requests, and print their held-out scores."""
    training.classify_texts(
        spark.read.schema(schemas.REQUEST_TEXTS).parquet(args.input),
        lake.models,
        args.run_id,
    )
    return training.read_scores(spark, lake.models, TFIDF_VERSION, args.run_id)


@command("input", "interval")
def stream(spark: SparkSession, lake: Lake, args: Namespace) -> Any:
    """Stream incoming text files into Bronze and incrementally update the ticket and KPI tables."""
    return {"batches": run_streams(spark, args.input, lake.streams, args.interval)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketlake", description=__doc__)
    parser.add_argument(
        "--lake",
        default="lake",
        help="base folder or URI of all layers (default: lake)",
    )
    for layer in fields(Lake):
        parser.add_argument(
            f"--{layer.name}-dir", help=f"instead of <lake>/{layer.name}"
        )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def _print_result(result: Any) -> None:
    if not isinstance(result, DataFrame):
        print(json.dumps(result, ensure_ascii=False))
        return
    for row in result.select(
        F.to_json(F.struct("*"), FORMAT_OPTIONS["json"])
    ).toLocalIterator():
        print(row[0])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    path_overrides = {
        layer.name: path
        for layer in fields(Lake)
        if (path := getattr(args, f"{layer.name}_dir"))
    }
    handler, *_ = COMMANDS[args.command]
    try:
        result = handler(
            get_session(), replace(Lake.under(args.lake), **path_overrides), args
        )
    except (quality.QualityGateError, IncompleteDatasetError, FileNotFoundError) as exc:
        print(f"{args.command}: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        _print_result(result)
    return 0
