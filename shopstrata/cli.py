"""Command-line interface with one subcommand per schedulable pipeline step.

A command exits with status 1 if it completes but detects a problem, such as a failed source load
or a failed mart check.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from shopstrata.bronze.csv_sources import build_ingestion_report
from shopstrata.bronze.landed_keys import profile_json_keys
from shopstrata.config import load_config
from shopstrata.gold.validation import VALIDATION_TABLE
from shopstrata.incremental import customers, order_lines
from shopstrata.jobs import BATCH_JOBS, STREAMS
from shopstrata.landing.generator import land_clickstream
from shopstrata.maintenance.compaction import TARGET_FILE_BYTES, compact_table
from shopstrata.maintenance.retention import (
    erase_dormant_customers,
    list_superseded_folders,
)
from shopstrata.plans.all_layers import run_all_layers
from shopstrata.plans.ingestion import ingest_all, verify_ingestion
from shopstrata.plans.refresh import refresh_stale_tables
from shopstrata.quality.rules import load_rules
from shopstrata.quality.source_checks import dq_rule_metrics
from shopstrata.runtime import build_session
from shopstrata.shop import FolderShop, Shop
from shopstrata.sources.lakehouse import (
    BRONZE,
    GOLD,
    LAYER_DESCRIPTIONS,
    SAVE_MODES,
    SILVER,
    Lakehouse,
)
from shopstrata.streaming.events import monitor_stream
from shopstrata.streaming.queries import Pace

MAX_DISPLAY_ROWS = 40

# Help text for the date options that only some jobs accept, keyed by job parameter name.
_JOB_DATE_OPTIONS = {
    "cutoff": "a model's first day to predict",
    "as_of": "the last day to monitor",
}


class CheckFailedError(Exception):
    """Raised when a command completes but detects a problem that needs attention."""


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _create_shop(lake: Lakehouse, options: Namespace) -> Shop:
    return FolderShop(options.tables, lake) if options.tables else Shop(lake)


def _set_up(lake: Lakehouse, options: Namespace) -> None:
    """Create the schemas, the landing zone and the checkpoint folder."""
    _show(lake.set_up())


def _generate(lake: Lakehouse, options: Namespace) -> None:
    """Replace the landed clickstream with synthetic events."""
    settings = lake.config.generator
    if options.events is not None:
        settings = replace(settings, num_events=options.events)
    path, event_count = land_clickstream(lake, settings)
    print(f"Landed {event_count} events in {path}")


def _ingest(lake: Lakehouse, options: Namespace) -> None:
    """Load the landing zone into the bronze tables."""
    outcomes = ingest_all(
        lake, public_sources=not options.clickstream_only, mode=options.mode
    )
    _show(build_ingestion_report(lake.spark, outcomes))
    if failed_sources := [
        outcome.source_name for outcome in outcomes if outcome.status == "failed"
    ]:
        raise CheckFailedError(f"Sources failed to load: {', '.join(failed_sources)}")
    _show(verify_ingestion(lake, outcomes))


def _require_valid_mart(lake: Lakehouse) -> None:
    checks = lake.read(GOLD, VALIDATION_TABLE).collect()
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        raise CheckFailedError(f"Mart checks failed: {', '.join(failed_checks)}")


def _run(lake: Lakehouse, options: Namespace) -> None:
    """Build every layer up to the validated mart, resuming the run if it was stopped."""
    _show(run_all_layers(lake, options.run_id).orderBy("stage", "table_name"))
    _require_valid_mart(lake)


def _refresh(lake: Lakehouse, options: Namespace) -> None:
    """Rebuild the silver and gold tables that are missing or stale after a source reload."""
    print(*refresh_stale_tables(_create_shop(lake, options)), sep="\n")
    _require_valid_mart(lake)


def _compact(lake: Lakehouse, options: Namespace) -> None:
    """Compact a table's small files."""
    partitions = compact_table(
        lake, options.layer, options.table, options.target_mib << 20
    )
    print(f"Compacted {len(partitions)} partitions of {options.table}")


def _erase(lake: Lakehouse, options: Namespace) -> None:
    """Erase customers from bronze who have had no activity since a given time."""
    _show(erase_dormant_customers(lake, options.active_since))
    if folders := list_superseded_folders(lake):
        raise CheckFailedError(
            f"Delete these superseded folders to finish: {', '.join(folders)}"
        )


def _superseded(lake: Lakehouse, options: Namespace) -> None:
    """List data folders from earlier runs that are no longer referenced by any table."""
    for layer in LAYER_DESCRIPTIONS:
        for path in lake.superseded_folders(layer):
            print(path)


def _keys(lake: Lakehouse, options: Namespace) -> None:
    """Profile the declared and undeclared JSON keys in a bronze clickstream table."""
    key_stats = profile_json_keys(
        lake.read(BRONZE, options.table or lake.config.clickstream.table)
    )
    for row in key_stats.orderBy("key_path").toLocalIterator():
        print(*row, sep="\t")


def _get_job_dates(options: Namespace) -> dict[str, date]:
    return {
        name: day for name in _JOB_DATE_OPTIONS if (day := getattr(options, name, None))
    }


def _job(lake: Lakehouse, options: Namespace) -> None:
    """Run one batch job and show its result."""
    result = BATCH_JOBS[options.name](
        lake.spark, _create_shop(lake, options), **_get_job_dates(options)
    )
    _show(lake.store(GOLD, options.save_as, result) if options.save_as else result)


def _check(lake: Lakehouse, options: Namespace) -> None:
    """Evaluate the data quality rules in a file against the raw sources."""
    metrics = dq_rule_metrics(
        lake.spark, _create_shop(lake, options), load_rules(options.rules)
    )
    _show(metrics)
    if failed_rules := metrics.filter(
        metrics.failure_rate > options.max_failure_rate
    ).collect():
        raise CheckFailedError(
            f"Rules fail too often: {', '.join(row.rule_name for row in failed_rules)}"
        )


def _upsert_customers(lake: Lakehouse, options: Namespace) -> None:
    """Upsert the raw customer exports into the current customers table."""
    load_no = customers.upsert_customers(
        lake, _create_shop(lake, options).raw("market_customers")
    )
    print(f"Merged load {load_no}")


def _refresh_order_lines(lake: Lakehouse, options: Namespace) -> None:
    """Rewrite the months of order lines affected by new exports; the first run is a full load."""
    shop = _create_shop(lake, options)
    exports = shop.raw("market_orders"), shop.raw("market_order_items")
    if lake.exists(SILVER, order_lines.TABLE):
        _show(order_lines.refresh_with_report(lake, *exports, options.since))
    else:
        order_lines.build_order_lines(lake, *exports)


def _stream(lake: Lakehouse, options: Namespace) -> None:
    """Run a streaming job from its checkpoint."""
    trigger_config = Pace(options.interval, options.max_files, options.state_partitions)
    monitor_stream(STREAMS[options.name](lake, trigger_config))


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shopstrata", description="Run the jobs of an online shop's lakehouse."
    )
    parser.add_argument("--config", help="a YAML or JSON settings file")
    parser.add_argument(
        "--root", help="the lakehouse's folder, if the settings don't name it"
    )
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the batch and streaming jobs.")

    def add_command(
        name: str, action: Callable, reads_sources: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        if reads_sources:
            subparser.add_argument(
                "--tables", help="read this folder of raw Parquet tables, not bronze"
            )
        return subparser

    add_command("setup", _set_up)
    add_command("generate", _generate).add_argument(
        "--events", type=int, help="how many to make"
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--mode", choices=SAVE_MODES, default="overwrite")
    ingest.add_argument(
        "--clickstream-only", action="store_true", help="skip the public sources"
    )

    add_command("run", _run).add_argument(
        "run_id", help="a name for the run, such as its date"
    )
    add_command("refresh", _refresh, reads_sources=True)

    job = add_command("job", _job, reads_sources=True)
    job.add_argument(
        "name", choices=BATCH_JOBS, metavar="name", help="as shown by 'list'"
    )
    job.add_argument(
        "--save-as", metavar="TABLE", help="also store the result as this gold table"
    )
    for name, help_text in _JOB_DATE_OPTIONS.items():
        job.add_argument(
            f"--{name.replace('_', '-')}", type=date.fromisoformat, help=help_text
        )

    check = add_command("check", _check, reads_sources=True)
    check.add_argument("rules", help="a YAML or JSON list of rules")
    check.add_argument(
        "--max-failure-rate", type=float, default=1.0, help="fail above this share"
    )

    add_command("upsert-customers", _upsert_customers, reads_sources=True)
    refresh = add_command(
        "refresh-order-lines", _refresh_order_lines, reads_sources=True
    )
    refresh.add_argument(
        "since", type=datetime.fromisoformat, help="the first new export's time"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("layer", choices=LAYER_DESCRIPTIONS)
    compact.add_argument("table")
    compact.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    add_command("erase-dormant", _erase).add_argument(
        "active_since", type=datetime.fromisoformat
    )
    add_command("superseded", _superseded)
    add_command("keys", _keys).add_argument(
        "table", nargs="?", help="by default the batch load's"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running with this trigger, such as '30 seconds'"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    stream.add_argument(
        "--state-partitions", type=int, help="tasks that share the stream's state"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for kind, jobs in (("job", BATCH_JOBS), ("stream", STREAMS)):
            for name, job in jobs.items():
                print(f"{kind} {name}: {_get_docstring_summary(job)}")
        return 0
    for name in _get_job_dates(options):
        if name not in inspect.signature(BATCH_JOBS[options.name]).parameters:
            parser.error(f"{options.name} takes no {name}")
    try:
        config = load_config(options.config, root=options.root)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"The settings can't be used: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(Lakehouse(build_session(options.master), config), options)
    except CheckFailedError as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0
