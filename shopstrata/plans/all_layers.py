"""Resumable end-to-end pipeline from landing files to the validated mart.

Stages are idempotent: each overwrites its tables and reads only the output of earlier stages. A
stage writes a completion record to the checkpoint directory once all its tables are written, and a
retry with the same run id resumes at the first stage without a record.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopstrata.gold.dimensions import DIMENSIONS, write_dimensions
from shopstrata.gold.facts import FACTS, write_facts
from shopstrata.gold.mart import MART_TABLE, mart_customer_360
from shopstrata.gold.validation import VALIDATION_TABLE, check_mart
from shopstrata.plans.ingestion import ingest_all
from shopstrata.runtime import create_small_dataframe
from shopstrata.shop import Shop
from shopstrata.silver.tables import SILVER_TABLES, build_silver_layer
from shopstrata.sources.lakehouse import BRONZE, GOLD, SILVER, Lakehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "run_report"


def _run_bronze(shop: Shop) -> list[str]:
    outcomes = ingest_all(shop.lake)
    # Downstream stages need every mapped source, so fail this stage unless all of them load.
    failures = [
        outcome
        for outcome in outcomes
        if outcome.status != "ok" and outcome.reason != "no_mapping"
    ]
    if failures:
        details = (
            f"{outcome.source_name}: {outcome.error_text or outcome.reason}"
            for outcome in failures
        )
        raise RuntimeError(f"Sources were not loaded: {'; '.join(details)}")
    return [outcome.bronze_table for outcome in outcomes if outcome.status == "ok"]


def _silver(shop: Shop) -> list[str]:
    build_silver_layer(shop.lake.spark, shop)
    return [table.name for table in SILVER_TABLES]


def _run_dimensions(shop: Shop) -> list[str]:
    write_dimensions(shop)
    return [dimension.table for dimension in DIMENSIONS]


def _run_facts(shop: Shop) -> list[str]:
    write_facts(shop)
    return [fact.table for fact in FACTS]


def _run_mart(shop: Shop) -> list[str]:
    mart_customer_360(shop.lake.spark, shop)
    return [MART_TABLE]


def _run_validation(shop: Shop) -> list[str]:
    for failed_check in check_mart(shop).filter("NOT passed").collect():
        log.warning("Mart check %s expected %s and found %s", *failed_check[:3])
    return [VALIDATION_TABLE]


class Stage(NamedTuple):
    """A pipeline stage. ``run`` writes tables to ``layer`` and returns their names."""

    name: str
    layer: str
    run: Callable[[Shop], list[str]]


STAGES = (
    Stage("bronze", BRONZE, _run_bronze),
    Stage("silver", SILVER, _silver),
    Stage("dimensions", GOLD, _run_dimensions),
    Stage("facts", GOLD, _run_facts),
    Stage("mart", GOLD, _run_mart),
    Stage("validation", GOLD, _run_validation),
)


def run_all_layers(lake: Lakehouse, run_id: str) -> DataFrame:
    """Run the incomplete stages for ``run_id``, then write and return the run report.

    The report lists each table's stage, its row count, and the attempt that completed the stage
    (``finished_in``). A new ``run_id``, such as the business date, reruns every stage.
    """
    lake.set_up()
    shop, files = Shop(lake), lake.files
    checkpoint_dir = lake.config.checkpoint_path("runs", run_id)
    attempt = files.take_next_number(f"{checkpoint_dir}/attempts")
    report_rows, written_tables = [], []
    for stage in STAGES:
        record_path = f"{checkpoint_dir}/{stage.name}.json"
        if not files.exists(record_path):
            log.info(
                "Attempt %d of run %s starts stage %s", attempt, run_id, stage.name
            )
            tables = stage.run(shop)
            files.publish_text(
                record_path, json.dumps({"attempt": attempt, "tables": tables})
            )
        record = json.loads(files.read_text(record_path))
        report_rows += [
            (table, stage.name, record["attempt"]) for table in record["tables"]
        ]
        written_tables += [(stage.layer, table) for table in record["tables"]]
    report = create_small_dataframe(
        lake.spark, report_rows, "table_name string, stage string, finished_in int"
    )
    return lake.store(
        GOLD, REPORT_TABLE, report.join(lake.row_counts(written_tables), "table_name")
    )
