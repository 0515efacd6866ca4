"""The command line. Master and cluster settings come from ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sunledger.jobs import (
    batch_reports,
    feed_archive,
    feed_screening,
    live_advice,
    publishing,
    refresh,
)
from sunledger.operators.feed import DEFAULT_VIEW
from sunledger.plans import catalog
from sunledger.plans.feed.queries import sql_over_view
from sunledger.plans.inputs import Inputs
from sunledger.sources.csv_files import read_readings
from sunledger.sources.topics import DEFAULT_TOPIC
from sunledger.streaming import replay, sinks

_ADDRESS_HELP = "kafka://host:port, or a folder with one sub-folder per topic"
_FOLDER_HELP = "folder for the job's checkpoints and tables; use it again to resume"


def _spark() -> SparkSession:
    return SparkSession.builder.appName("sunledger").getOrCreate()


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return None if args.once else args.interval


def _reports(args: argparse.Namespace) -> None:
    """Print the eight UV and melanoma reports from two CSV inputs, and save six of them."""
    batch_reports.run_batch_reports(
        _spark(), args.readings, args.statistics, args.output
    )


def _live(args: argparse.Namespace) -> None:
    """Print and store protection advice for every 21 seconds of a topic."""
    queries = live_advice.start_live_advice(
        _spark(),
        args.address,
        args.folder,
        args.topic,
        _get_trigger_interval(args),
        args.clock,
        max_per_batch=args.max_per_batch,
    )
    sinks.await_queries(*queries)


def _timed(args: argparse.Namespace) -> None:
    """On a timer, print a topic's new messages with the advice that they alone give."""
    query = live_advice.start_timed_advice(
        _spark(),
        args.address,
        args.folder,
        args.topic,
        _get_trigger_interval(args),
        args.max_per_batch,
    )
    sinks.await_queries(query)


def _replay(args: argparse.Namespace) -> None:
    """Run the timed job over stored messages, in equal batches that every run cuts alike."""
    spark = _spark()
    address = f"{args.folder}/topics"
    per_batch = replay.write_replay_topic(
        spark.read.parquet(args.messages), address, batches=args.batches
    )
    backlog = {"interval": None, "max_per_batch": per_batch}
    sinks.await_queries(
        live_advice.start_timed_advice(spark, address, args.folder, **backlog)
    )


def _archive(args: argparse.Namespace) -> None:
    """Keep a topic's messages as CSV readings that the reports can read."""
    spark = _spark()
    cities = spark.read.parquet(args.cities)
    query = feed_archive.start_archiving(
        spark,
        args.address,
        args.archive,
        cities,
        args.topic,
        _get_trigger_interval(args),
        args.max_per_batch,
    )
    sinks.await_queries(query)


def _learn(args: argparse.Namespace) -> None:
    """Learn from CSV readings how high UV can plausibly be, and store that for screening."""
    feed_screening.train_model_if_missing(
        read_readings(_spark(), args.readings), args.model
    )


def _screen(args: argparse.Namespace) -> None:
    """Judge a topic's values by a stored model, and quarantine the implausible ones."""
    spark = _spark()
    query = feed_screening.start_screening(
        spark,
        args.address,
        args.folder,
        args.model,
        spark.read.parquet(args.cities),
        args.topic,
        _get_trigger_interval(args),
        args.max_per_batch,
    )
    sinks.await_queries(query)


def _refresh(args: argparse.Namespace) -> None:
    """Take deliveries and a release into the stored tables, and print the figures that changed."""
    inputs = Inputs(_spark(), args.data_dir)
    tables = refresh.ReportTables(_spark(), args.folder, inputs.sites())
    if not tables.is_loaded():
        tables.load(inputs.raw(), inputs.table("cancer_stats"))
    lines = inputs.table("reading_lines"), inputs.table("cancer_lines")
    figures = refresh.refresh_reports(tables, *lines, args.output)
    sinks.show("Changed figures", figures.filter("changed"))


def _publish(args: argparse.Namespace) -> None:
    """Publish stored responses of the UV service to a topic."""
    limit = {"maxFilesPerTrigger": args.max_per_batch} if args.max_per_batch else {}
    queries = publishing.start_publishing(
        _spark(),
        args.source,
        args.address,
        args.folder,
        args.topic,
        _get_trigger_interval(args),
        **limit,
    )
    sinks.await_queries(*queries)


def _relay(args: argparse.Namespace) -> None:
    """Publish stored responses, and give advice on what was published."""
    publishing.run_responses_to_advice(
        _spark(),
        args.source,
        args.address,
        args.folder,
        args.topic,
        _get_trigger_interval(args),
        show=True,
        max_per_batch=args.max_per_batch,
    )


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the input tables."""
    result = catalog.get_all_queries()[args.name](_spark(), args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        sinks.show(args.name, result)


def _sql(args: argparse.Namespace) -> None:
    """Answer a SQL statement over a view of the stored observations."""
    sinks.show(
        args.view, sql_over_view(_spark(), args.data_dir, args.view, args.statement)
    )


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:28}{inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, **positionals: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        options.set_defaults(run=run)
        for name, meaning in positionals.items():
            options.add_argument(name, help=meaning)
        return options

    command(
        _reports,
        readings="CSV file or folder of readings",
        statistics="CSV file or folder of cancer statistics",
        output="folder for the report files; must not exist",
    )
    source = "folder of stored responses, as Parquet"
    live = command(_live, address=_ADDRESS_HELP, folder=_FOLDER_HELP)
    live.add_argument(
        "--clock", choices=("arrived_at", "observed_at"), default="arrived_at"
    )
    publish = command(
        _publish, source=source, address=_ADDRESS_HELP, folder=_FOLDER_HELP
    )
    relay = command(_relay, source=source, address=_ADDRESS_HELP, folder=_FOLDER_HELP)
    timed = command(_timed, address=_ADDRESS_HELP, folder=_FOLDER_HELP)
    cities = "Parquet table of each city's position and UTC offset"
    archive = command(
        _archive,
        address=_ADDRESS_HELP,
        archive="folder of the CSV readings; use it again to resume",
        cities=cities,
    )
    model = "folder of the stored model; one that exists is kept"
    command(_learn, readings="CSV file or folder of readings", model=model)
    screen = command(
        _screen,
        address=_ADDRESS_HELP,
        folder=_FOLDER_HELP,
        model="see: learn",
        cities=cities,
    )
    for stream in (live, timed, archive, screen, publish, relay):
        stream.add_argument(
            "--max-per-batch", type=int, help="records of Kafka, files of a folder"
        )
        stream.add_argument("--topic", default=DEFAULT_TOPIC)
        stream.add_argument("--interval", default=live_advice.LIVE_INTERVAL)
        stream.add_argument("--once", action="store_true", help="catch up and end")
    archive.set_defaults(interval=feed_archive.ARCHIVE_INTERVAL)

    replaying = command(
        _replay,
        messages="Parquet table of a topic's records",
        folder="new folder for the results",
    )
    replaying.add_argument("--batches", type=int, default=replay.REPLAY_BATCHES)

    data_dir = "folder that holds <table>.parquet"
    command(
        _refresh,
        data_dir=data_dir,
        folder="folder of the stored tables; the first update fills it",
        output="folder for this update's old and changed figures",
    )
    query = command(_query)
    query.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="name", help="see: list"
    )
    query.add_argument("data_dir", help=data_dir)
    query.add_argument(
        "--output", help="save the whole result as Parquet in this new folder"
    )
    sql = command(_sql, data_dir=data_dir)
    sql.add_argument(
        "statement", nargs="?", help="by default, the mean UV and its advice"
    )
    sql.add_argument("--view", default=DEFAULT_VIEW)
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)
