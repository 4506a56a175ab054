"""The command line: one subcommand for each job that a team schedules or runs by hand."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import live, maintenance, reporting
from skyledger.jobs import warehouse as jobs
from skyledger.jobs.named_tables import TableNames, refresh_named_tables
from skyledger.operators import landing_audit
from skyledger.plans.catalogue import get_named_queries
from skyledger.session import build_session
from skyledger.sources import landing
from skyledger.sources.snapshots import stream_snapshots
from skyledger.sources.topics import FolderTopic, KafkaTopic, Topic
from skyledger.streaming import relay
from skyledger.streaming.live_tables import POSITION_BUCKETS
from skyledger.streaming.runner import StageRun

LANDING_AUDITS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "inventory": landing.list_files,
    "schema_drift": lambda spark, folder: landing_audit.schema_drift(
        landing.read_files(spark, folder)
    ),
    "replayed_files": lambda spark, folder: landing_audit.replayed_files(
        landing.read_files(spark, folder)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def publish(arguments: Namespace) -> None:
    """Publish one message per aircraft of each new saved snapshot."""
    spark = _get_session()
    polls = stream_snapshots(spark, arguments.snapshots)
    _print_stage_counts(
        publish=relay.publish_polls(
            polls,
            _open_topic(spark, arguments),
            arguments.checkpoint,
            arguments.interval,
        )
    )


def land(arguments: Namespace) -> None:
    """Land the topic's new messages as files of JSON lines."""
    messages = _open_topic(_get_session(), arguments).subscribe(arguments.batch_size)
    places = arguments.landing, arguments.checkpoint
    _print_stage_counts(
        land=relay.land_messages(
            messages, *places, arguments.lines_per_file, arguments.interval
        )
    )


def follow(arguments: Namespace) -> None:
    """Keep one of the warehouse's live tables current from the topic."""
    warehouse = _open_warehouse(arguments)
    table = live.create_live_table(warehouse, arguments.table, arguments.buckets)
    topic = _open_topic(warehouse.spark, arguments)
    live.consume_topic(
        table, topic, arguments.batch_size, arguments.interval
    ).awaitTermination()
    _write_or_show(table.read(), arguments)


def refresh(arguments: Namespace) -> None:
    """Bring all tables up to date from the landing folder, then check their quality."""
    _print_quality_result(
        jobs.refresh(
            _open_warehouse(arguments), arguments.landing, arguments.files_per_batch
        )
    )


def update(arguments: Namespace) -> None:
    """Like refresh, but revisit only the days with new observations, and run no checks."""
    _print_stage_counts(
        **jobs.update(
            _open_warehouse(arguments), arguments.landing, arguments.files_per_batch
        )
    )


def refine(arguments: Namespace) -> None:
    """Bring named catalog tables up to date from an existing raw table."""
    names = TableNames(
        **{table.name: getattr(arguments, table.name) for table in fields(TableNames)}
    )
    _print_stage_counts(
        **refresh_named_tables(
            _get_session(), names, arguments.checkpoint, arguments.files_per_batch
        )
    )


def backfill(arguments: Namespace) -> None:
    """Rebuild the observations and the gold tables from the whole raw table, then switch to them."""
    maintenance.backfill_observations(_open_existing_warehouse(arguments))


def expire(arguments: Namespace) -> None:
    """Archive the observations before a day, and take those days out of the observations and positions."""
    for day in maintenance.expire_days(
        _open_existing_warehouse(arguments), arguments.first_kept_day
    ):
        print(f"expired {day}")


def check(arguments: Namespace) -> None:
    """Run the quality checks. A FAIL is printed and does not fail the command."""
    _print_quality_result(jobs.check_quality(_open_existing_warehouse(arguments)))


def compact(arguments: Namespace) -> None:
    """Copy the lines of new landing files into few large files per landing day."""
    lines = landing.stream_lines(_get_session(), arguments.landing)
    _print_stage_counts(compact=maintenance.compact_lines(lines, arguments.archive))


def audit(arguments: Namespace) -> None:
    """List the landing folder, or look for schema drift or replayed files in it."""
    _write_or_show(
        LANDING_AUDITS[arguments.name](_get_session(), arguments.landing), arguments
    )


def report(arguments: Namespace) -> None:
    """Compute a dashboard tile, a set of checks or an analysis from the stored tables."""
    period = reporting.Period(
        _open_existing_warehouse(arguments), arguments.first_day, arguments.last_day
    )
    _write_or_show(reporting.REPORTS[arguments.name](period), arguments)


def register(arguments: Namespace) -> None:
    """Publish the tables as views in a database of Spark's catalog."""
    _open_existing_warehouse(arguments).register(arguments.database)


def sql(arguments: Namespace) -> None:
    """Run Spark SQL over raw_events, observations, positions, daily_metrics, aircraft and quality_report."""
    warehouse = _open_existing_warehouse(arguments)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def query(arguments: Namespace) -> None:
    """Run a named query over a folder of exported datasets."""
    _write_or_show(
        get_named_queries()[arguments.name](_get_session(), arguments.data), arguments
    )


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_topic(spark: SparkSession, arguments: Namespace) -> Topic:
    if arguments.servers:
        return KafkaTopic(
            spark, arguments.servers, arguments.topic, dict(arguments.kafka_option)
        )
    return FolderTopic(spark, arguments.topic)


def _open_warehouse(arguments: Namespace) -> jobs.Warehouse:
    return jobs.Warehouse(_get_session(), arguments.warehouse, arguments.format)


def _open_existing_warehouse(arguments: Namespace) -> jobs.Warehouse:
    """Tables read as empty until they are written, so a mistyped folder would otherwise pass every check."""
    warehouse = _open_warehouse(arguments)
    if not warehouse.raw.exists():
        raise SystemExit(f"No warehouse at {arguments.warehouse}; run refresh first")
    return warehouse


def _print_stage_counts(**stages: StageRun) -> None:
    """A stage that keeps running never gets this far."""
    for stage, run in stages.items():
        run.query.awaitTermination()
        print(f"{stage}: read {run.rows_read} rows, wrote {run.rows_written}")


def _print_quality_result(verdict: jobs.Verdict) -> None:
    verdict.report.orderBy("check").show(truncate=False)
    print(f"{verdict.status}: {verdict.failed_checks} failed checks")


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    topic = ArgumentParser(add_help=False)
    topic.add_argument(
        "--topic", required=True, help="a Kafka topic, or without --servers a folder"
    )
    topic.add_argument("--servers", help="Kafka bootstrap servers")
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector, such as kafka.group.id",
    )
    topic.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '30 seconds'",
    )

    subscription = ArgumentParser(add_help=False, parents=[topic])
    subscription.add_argument(
        "--batch-size",
        type=int,
        help="most messages in a batch; files for a folder topic",
    )

    progress = ArgumentParser(add_help=False)
    progress.add_argument(
        "--checkpoint",
        required=True,
        help="the folder that records this stream's progress",
    )

    landed = ArgumentParser(add_help=False)
    landed.add_argument("--landing", required=True, help="the landing folder")

    tables = ArgumentParser(add_help=False)
    tables.add_argument(
        "--warehouse", required=True, help="the root folder of the tables"
    )
    tables.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="their file format",
    )

    backlog = ArgumentParser(add_help=False)
    backlog.add_argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in batches of this many files",
    )

    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    )

    parser = ArgumentParser(
        prog="skyledger", description="Aircraft position analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    command(publish, topic, progress).add_argument(
        "--snapshots", required=True, help="the folder of saved snapshots"
    )
    land_options = command(land, subscription, progress, landed)
    land_options.add_argument(
        "--lines-per-file",
        type=int,
        default=landing.LINES_PER_FILE,
        help="most lines in a file",
    )
    follow_options = command(follow, subscription, tables, result)
    follow_options.add_argument("table", choices=live.LIVE_TABLES)
    follow_options.add_argument(
        "--buckets",
        type=int,
        default=POSITION_BUCKETS,
        help="folders of latest_positions",
    )
    command(refresh, landed, tables, backlog)
    command(update, landed, tables, backlog)
    refine_options = command(refine, progress, backlog)
    for table in fields(TableNames):
        refine_options.add_argument(
            f"--{table.name}",
            default=table.default,
            help="a table name; default %(default)s",
        )
    command(backfill, tables)
    expire_options = command(expire, tables)
    expire_options.add_argument(
        "--first-kept-day", required=True, type=date.fromisoformat, help="a UTC day"
    )
    command(check, tables)
    command(compact, landed).add_argument(
        "--archive", required=True, help="the archive folder"
    )
    command(audit, landed, result).add_argument("name", choices=LANDING_AUDITS)
    report_options = command(report, tables, result)
    report_options.add_argument(
        "name", choices=reporting.REPORTS, metavar="name", help="one of: %(choices)s"
    )
    report_options.add_argument(
        "--first-day", type=date.fromisoformat, help="the first UTC day to read"
    )
    report_options.add_argument(
        "--last-day", type=date.fromisoformat, help="the last UTC day to read"
    )
    command(register, tables).add_argument("database")
    command(sql, tables, result).add_argument("statement")
    query_options = command(query, result)
    query_options.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the queries command",
    )
    query_options.add_argument(
        "--data", required=True, help="the folder of exported datasets"
    )
    command(queries)
    return parser
