"""Command-line interface with one subcommand per job, for use from a scheduler or shell.

Each ``@command`` function defines a subcommand of that name, with its keyword parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import days_between
from millrace.plans.classifier import samples as classifier
from millrace.plans.classifier.experiments import Experiment
from millrace.plans.classifier.model import ELASTIC_NET, RIDGE
from millrace.plans.patients import study
from millrace.plans.quakes import store as quakes
from millrace.plans.quakes.feed import CsvFeed
from millrace.plans.search.analysis import english_terms, simple_terms
from millrace.plans.search.index import TermIndex
from millrace.plans.search.ranking import search_phrase
from millrace.plans.sensors import warehouse as sensors
from millrace.plans.shop import workday
from millrace.plans.shop.collections import COLLECTIONS, PRODUCTS
from millrace.plans.shop.store import Shop
from millrace.plans.shop.validation import read_documents, read_inbox
from millrace.session import build_session
from millrace.sources.database import SETTINGS_PREFIX, Database
from millrace.sources.keyed import KeyedTable
from millrace.sources.tables import save_snapshot
from millrace.streaming import weather
from millrace.streaming.batches import Pace
from millrace.streaming.carts import consume_cart_updates
from millrace.streaming.orders import OrderIngestor
from millrace.streaming.quakes import StreamingQuakeStats
from millrace.streaming.scoring import score_sample_stream
from millrace.streaming.sensors import StreamingReadingStore
from millrace.streaming.topics import open_topic

COMMANDS: dict[str, Callable] = {}


def command(job: Callable) -> Callable:
    """Register ``job`` as a CLI subcommand."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def load_sensors(
    spark: SparkSession,
    *,
    deliveries: str,
    warehouse: str,
    run_time: datetime | None = None,
    again: datetime | None = None,
):
    """Load new sensor CSV files into the fact table, both marts and the audit table.

    Use --again to also reprocess the file delivered at that timestamp.
    """
    return sensors.run(
        spark,
        deliveries,
        warehouse,
        run_time or datetime.now(UTC),
        again=[again] if again else [],
    )


@command
def publish_sensors(
    spark: SparkSession, *, warehouse: str, table: str = "sensor_site_daily"
):
    """Upsert the site mart into the database specified in the Spark config."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}.url")
    sensors.SensorWarehouse(spark, warehouse).publish_site_mart(database, table)


@command
def stream_sensors(
    spark: SparkSession, *, arrivals: str, location: str, interval: str | None = None
):
    """Stream incoming sensor readings into the fact table and site mart."""
    StreamingReadingStore(spark, location).consume(arrivals, Pace(interval))


@command
def load_quakes(
    spark: SparkSession, *, feed: str, lake: str, warehouse: str, start: date, end: date
):
    """Incrementally load the earthquake lake, operational table and marts up to --end (exclusive)."""
    return quakes.run(spark, feed, lake, warehouse, start, end)


@command
def backfill_quakes(
    spark: SparkSession, *, feed: str, lake: str, warehouse: str, start: date, end: date
):
    """Backfill dates missing from the earthquake lake."""
    return quakes.QuakeStore(spark, warehouse, lake).backfill(
        CsvFeed(spark, feed), days_between(start, end)
    )


@command
def publish_quakes(spark: SparkSession, *, warehouse: str, start: date, end: date):
    """Republish both marts from the operational table for dates from --start to --end (exclusive)."""
    return quakes.republish(spark, warehouse, start, end)


@command
def stream_quakes(
    spark: SparkSession, *, arrivals: str, location: str, interval: str | None = None
):
    """Update daily earthquake statistics from a stream of feed downloads."""
    StreamingQuakeStats(spark, location).consume(arrivals, Pace(interval))


@command
def reload_shop(spark: SparkSession, *, inbox: str, shop: str, bare: bool = False):
    """Rebuild the four shop collections from JSON Lines files. Use --bare for documents without an envelope."""
    input_df = read_documents(spark, inbox) if bare else read_inbox(spark, inbox)
    return (
        Shop(spark, shop).reload(input_df).groupBy("collection_name", "outcome").count()
    )


@command
def insert_documents(
    spark: SparkSession,
    *,
    inbox: str,
    shop: str,
    export: str | None = None,
    bare: bool = False,
):
    """Insert new, valid documents from JSON Lines files into the shop's collections."""
    input_df = read_documents(spark, inbox) if bare else read_inbox(spark, inbox)
    for collection in COLLECTIONS:
        Shop(spark, shop, export).insert(input_df, collection)


@command
def update_shop(
    spark: SparkSession,
    *,
    updates: str,
    batch: str,
    shop: str,
    reports: str,
    export: str | None = None,
):
    """Idempotently apply a named batch of updates to the shop and write its reports."""
    return workday.run(
        spark, spark.read.parquet(updates), batch, shop, reports, export=export
    )


@command
def run_shop(
    spark: SparkSession,
    *,
    inbox: str,
    updates: str,
    batch: str,
    shop: str,
    reports: str,
    clock: datetime,
    export: str | None = None,
):
    """Idempotently apply a named batch of inserts and updates, then expire carts and write the reports."""
    return workday.run_with_inserts(
        spark, inbox, updates, batch, shop, reports, clock, export=export
    )


@command
def expire_carts(
    spark: SparkSession,
    *,
    shop: str,
    export: str | None = None,
    clock: datetime | None = None,
):
    """Delete expired carts."""
    return Shop(spark, shop, export).expire_carts(clock or datetime.now(UTC))


@command
def stream_carts(
    spark: SparkSession,
    *,
    arrivals: str,
    shop: str,
    export: str | None = None,
    interval: str | None = None,
):
    """Apply a stream of updates to the shop's carts."""
    consume_cart_updates(Shop(spark, shop, export), arrivals, Pace(interval))


@command
def stream_orders(
    spark: SparkSession,
    *,
    arrivals: str,
    shop: str,
    export: str | None = None,
    interval: str | None = None,
):
    """Validate and insert incoming orders, and update revenue per category."""
    OrderIngestor(Shop(spark, shop, export)).consume(arrivals, Pace(interval))


@command
def index_products(
    spark: SparkSession,
    *,
    shop: str,
    index: str,
    export: str | None = None,
    stemmed: bool = False,
    changes: bool = False,
):
    """Build the product search index, or update it incrementally with --changes."""
    term_index = TermIndex(spark, index, english_terms if stemmed else simple_terms)
    store = Shop(spark, shop, export)
    if changes:
        term_index.follow(store.table(PRODUCTS))
    else:
        term_index.build(store.read(PRODUCTS))


@command
def search_products(
    spark: SparkSession,
    *,
    shop: str,
    index: str,
    phrase: str,
    export: str | None = None,
    stemmed: bool = False,
):
    """Rank products by relevance to a phrase. --stemmed must match the setting used to build the index."""
    term_index = TermIndex(spark, index, english_terms if stemmed else simple_terms)
    return search_phrase(term_index, Shop(spark, shop, export).read(PRODUCTS), phrase)


@command
def study_patients(spark: SparkSession, *, register: str, year: int, output: str):
    """Write the profile, cohorts, statistics and corrected snapshot of a patient register."""
    study.run(spark.read.parquet(register), year, output)


@command
def convert_weather(
    spark: SparkSession,
    *,
    source: str,
    sink: str,
    rejects: str,
    consumer: str,
    progress: str,
    interval: str | None = None,
):
    """Add Fahrenheit and Kelvin temperatures to weather messages and publish them to the sink topic."""
    weather.convert(
        *(open_topic(spark, name) for name in (source, sink, rejects)),
        consumer,
        progress,
        Pace(interval),
    )


@command
def follow_weather(
    spark: SparkSession,
    *,
    source: str,
    sink: str,
    consumer: str,
    progress: str,
    interval: str | None = None,
):
    """Mirror the weather topic, starting from its latest offsets."""
    weather.follow(
        open_topic(spark, source),
        open_topic(spark, sink),
        consumer,
        progress,
        Pace(interval),
    )


@command
def summarise_weather(
    spark: SparkSession, *, source: str, location: str, interval: str | None = None
):
    """Maintain hourly temperature statistics per station."""
    weather.HourlyStatistics(spark, location).consume(
        open_topic(spark, source), Pace(interval)
    )


@command
def train_classifier(
    spark: SparkSession,
    *,
    samples: str,
    location: str,
    experiment: str,
    elastic_net: bool = False,
):
    """Train, evaluate and save a classifier, log the run, and print the model path."""
    tracker = Experiment(spark, location, experiment)
    run = classifier.train(
        spark.read.parquet(samples), tracker, ELASTIC_NET if elastic_net else RIDGE
    )
    return tracker.model_path(run.run_id)


@command
def score_samples(spark: SparkSession, *, model: str, samples: str, output: str):
    """Score all new samples with a saved classifier and write the "scores" table under --output."""
    scores_df = classifier.score_new_samples(
        PipelineModel.load(model), spark.read.parquet(samples)
    )
    return save_snapshot(scores_df, output, "scores")


@command
def stream_scores(
    spark: SparkSession,
    *,
    model: str,
    arrivals: str,
    location: str,
    interval: str | None = None,
):
    """Score new samples with a saved classifier as they arrive."""
    return score_sample_stream(spark, model, arrivals, location, Pace(interval))


@command
def export_table(spark: SparkSession, *, table: str, output: str):
    """Export the current rows of a keyed table to a new directory of plain Parquet files."""
    KeyedTable.for_reading(spark, table).read().write.parquet(output)


@command
def list_unused(spark: SparkSession, *, table: str):
    """List a keyed table's unreferenced directories for a retention job. Delete them only while no job is writing."""
    return "\n".join(KeyedTable.for_reading(spark, table).unused_folders())


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp argument, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Restartable data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            if param_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                converter = {date: date.fromisoformat, datetime: instant}.get(
                    param_type, param_type
                )
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, type=converter, required=required, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any. For a DataFrame, show only the first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result = COMMANDS[name](
        SparkSession.getActiveSession() or build_session(f"millrace {name}"), **options
    )
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
