"""The command line. It exits with 1 if a quality check fails, and with 2 if input is unusable."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import checks
from meterlake.operators.aggregates import TOP_ROUTES_LIMIT
from meterlake.operators.checks import Thresholds
from meterlake.operators.cleaning import Rules
from meterlake.plans import (
    bronze,
    builds,
    compaction,
    corrections,
    gold,
    history,
    medallion,
    quality,
    refresh,
    silver,
)
from meterlake.plans.views import VIEWS
from meterlake.queries.catalog import QUERIES
from meterlake.schema import Month
from meterlake.session import get_session
from meterlake.sources import files
from meterlake.sources.deliveries import SchemaError, open_delivery
from meterlake.sources.lake import LAYERS, Lake
from meterlake.sources.tables import IncompleteTableError, Table
from meterlake.streaming import live_feed, trip_files, zone_activity
from meterlake.streaming.base import StreamJob

log = logging.getLogger(__name__)

CHECK_FAILED = 1
BAD_INPUT = 2

STREAMING_JOBS = {
    "raw-ingest": trip_files.RawIngest,
    "daily-revenue": trip_files.DailyRevenue,
    "latest-corrections": trip_files.LatestCorrections,
    "feed-parser": live_feed.FeedParser,
    "cleaned-trips": live_feed.CleanedTrips,
    "quality-monitor": live_feed.QualityMonitor,
    "zone-demand": zone_activity.ZoneDemand,
    "busy-spells": zone_activity.BusySpells,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        args.command(spark or get_session(settings=dict(args.conf)), args)
    except quality.QualityGateError as error:
        log.error("%s", error)
        return CHECK_FAILED
    except (
        SchemaError,
        bronze.LoadError,
        IncompleteTableError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return BAD_INPUT
    return 0


def run(spark: SparkSession, args: Arguments) -> None:
    """Load, clean and aggregate, with a quality gate after each layer. Resumes a stopped run."""
    job = medallion.Medallion(
        _build_lake(spark, args),
        open_delivery(spark, args.source),
        months=args.month,
        rules=_build_rules(args),
        limits=_build_thresholds(args),
        skip_checks=args.skip_checks,
        reload=args.reload,
    )
    job.run()
    _show(gold.sizes(job.lake))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load months into the raw layer, replacing those that are already stored."""
    bronze.ingest(
        _build_lake(spark, args), open_delivery(spark, args.source), args.month
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Update the cleaned table, or clean some months into the table kept by source month."""
    lake = _build_lake(spark, args)
    rules = _build_rules(args)
    if args.month is None:
        refresh.refresh_silver(lake, rules, args.whole)
        return
    for month in args.month:
        silver.clean_month(lake, *month, rules)
    _show(silver.summarize_monthly_removals(lake, args.month, rules))


def promote(spark: SparkSession, args: Arguments) -> None:
    """Check each raw month on its own, and build the cleaned table from those that pass."""
    lake = _build_lake(spark, args)
    rules = _build_rules(args)
    _show(
        silver.promote(
            lake, lake.raw_trips.read(as_stored=True), rules, _build_thresholds(args)
        )
    )
    corrections.reapply(lake, rules)


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Store the raw rows that cleaning refuses, and count them by reason."""
    lake = _build_lake(spark, args)
    silver.quarantine(lake, lake.raw_trips.read(), _build_rules(args))
    _show(lake.rejected_trips.read().groupBy("reject_reason").count())


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Type and clean an archive whose values are all text."""
    silver.backfill(
        _build_lake(spark, args), _read(spark, args.source), _build_rules(args)
    )


def correct(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections into the cleaned table, and bring the aggregate tables in line."""
    lake = _build_lake(spark, args)
    days = corrections.apply(lake, _read(spark, args.source), _build_rules(args))
    if args.daily_only:
        corrections.refresh_daily_revenue(lake, days)
    else:
        refresh.refresh_gold(lake)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the cleaned table's fragmented months into few files with separate time ranges."""
    lake = _build_lake(spark, args)
    guard = partial(builds.rewriting, lake)
    compaction.compact(builds.require_complete_silver(lake), args.target_rows, guard)


def versions(spark: SparkSession, args: Arguments) -> None:
    """Build the history of trip versions, which cleaning and correcting then keep current."""
    history.rebuild(_build_lake(spark, args), _build_rules(args))


def rewind(spark: SparkSession, args: Arguments) -> None:
    """Show or store the cleaned trips as they stood before the corrections after a given time."""
    _write_or_show(
        history.read_trips_as_of(_build_lake(spark, args), args.to, Rules()),
        args.output,
    )


def aggregate(spark: SparkSession, args: Arguments) -> None:
    """Replace the aggregate tables, from all cleaned trips or from one pickup month."""
    lake = _build_lake(spark, args)
    _show(gold.build(lake, args.month, _get_cleaned_table(lake, args), args.top_routes))


def check(spark: SparkSession, args: Arguments) -> None:
    """Check one stored layer or all of them."""
    lake = _build_lake(spark, args)
    findings = quality.run_checks(
        lake,
        args.layer,
        _build_thresholds(args),
        cleaned=_get_cleaned_table(lake, args),
    )
    _show(checks.summarize_results(quality.to_dataframe(spark, findings)))
    quality.require_passed(findings)


def show(spark: SparkSession, args: Arguments) -> None:
    """Show a profile, an aggregate table or a report of the stored layers."""
    _show(VIEWS[args.view](_build_lake(spark, args)))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that land in a folder."""
    job = STREAMING_JOBS[args.job](spark, args.folder, Rules(as_of=args.as_of))
    job.start(
        job.read_files(args.source, args.files_per_batch), args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.source), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *options: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(command=action)
        for add_options in (*options, _conf_option):
            add_options(sub)
        return sub

    sub = command(
        run,
        _source_option,
        _lake_options,
        _months_option,
        _as_of_option,
        _limit_options,
    )
    sub.add_argument(
        "--skip-checks", action="store_true", help="make no quality checks"
    )
    sub.add_argument("--reload", action="store_true", help="load finished months again")

    command(ingest, _source_option, _lake_options, _months_option)

    sub = command(clean, _lake_options, _months_option, _as_of_option)
    sub.add_argument(
        "--whole", action="store_true", help="rebuild even what has not changed"
    )

    command(promote, _lake_options, _as_of_option, _limit_options)
    command(quarantine, _lake_options, _as_of_option)
    command(backfill, _source_option, _lake_options, _as_of_option)

    sub = command(correct, _source_option, _lake_options, _as_of_option)
    sub.add_argument(
        "--daily-only", action="store_true", help="restate only their days' revenue"
    )

    sub = command(compact, _lake_options)
    sub.add_argument(
        "--target-rows", type=int, default=10_000_000, help="default: %(default)s"
    )

    command(versions, _lake_options, _as_of_option)

    sub = command(rewind, _lake_options, _output_option)
    sub.add_argument(
        "--to", type=datetime.fromisoformat, required=True, help="a wall-clock time"
    )

    sub = command(aggregate, _lake_options, _cleaned_option)
    sub.add_argument(
        "--month", type=Month.parse, metavar="YYYY-MM", help="default: all"
    )
    sub.add_argument(
        "--top-routes", type=int, default=TOP_ROUTES_LIMIT, help="default: %(default)s"
    )

    sub = command(check, _lake_options, _cleaned_option, _limit_options)
    sub.add_argument("--layer", choices=(*LAYERS, "all"), default="all")

    sub = command(show, _lake_options)
    sub.add_argument("view", choices=VIEWS, metavar="VIEW", help="one of: %(choices)s")

    sub = command(stream, _source_option, _as_of_option)
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument(
        "--folder", required=True, help="where the job keeps tables and checkpoint"
    )
    sub.add_argument(
        "--every", help="go on at an interval, such as '5 minutes'; default: catch up"
    )
    sub.add_argument(
        "--files-per-batch", type=int, help=f"default: {StreamJob.files_per_batch}"
    )

    sub = command(query, _source_option, _output_option)
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _conf_option(parser: argparse.ArgumentParser) -> None:
    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", maxsplit=1)
        return key, value

    settings = {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting; may be repeated", **settings)


def _source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="path or URI of the input")


def _output_option(parser: argparse.ArgumentParser) -> None:
    wording = "a new folder for the whole result; default: show its start"
    parser.add_argument("--output", help=wording)


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the three layers"
    )
    for layer in LAYERS:
        parser.add_argument(f"--{layer}", help=f"another folder for the {layer} layer")


def _months_option(parser: argparse.ArgumentParser) -> None:
    months = {
        "type": Month.parse,
        "nargs": "+",
        "action": "extend",
        "metavar": "YYYY-MM",
    }
    parser.add_argument("--month", help="source months; default: all", **months)


def _as_of_option(parser: argparse.ArgumentParser) -> None:
    wording = "wall-clock time after which a pickup lies in the future; default: now"
    parser.add_argument("--as-of", type=datetime.fromisoformat, help=wording)


def _limit_options(parser: argparse.ArgumentParser) -> None:
    for limit in fields(Thresholds):
        flag = f"--{limit.name.replace('_', '-')}"
        default = limit.default
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _cleaned_option(parser: argparse.ArgumentParser) -> None:
    wording = "use the cleaned table that 'clean --month' fills"
    parser.add_argument("--by-source-month", action="store_true", help=wording)


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(
        spark,
        *(getattr(args, layer) or files.join(args.lake, layer) for layer in LAYERS),
    )


def _build_rules(args: Arguments) -> Rules:
    return Rules(as_of=args.as_of) if args.as_of else Rules()


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(
        **{limit.name: getattr(args, limit.name) for limit in fields(Thresholds)}
    )


def _get_cleaned_table(lake: Lake, args: Arguments) -> Table | None:
    return lake.monthly_cleaned_trips if args.by_source_month else None


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(files.require_exists(spark, path))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(200, truncate=False)
