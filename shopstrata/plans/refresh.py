"""Rebuild only the tables that are stale relative to their sources.

Every derived table records the loads it was built from, so a refresh needs no state of its own.
After a reload or an interrupted run, it identifies stale tables from the stored lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from shopstrata.gold.dimensions import DIMENSIONS, write_dimension
from shopstrata.gold.facts import FACTS, write_fact
from shopstrata.gold.mart import MART_TABLE, write_mart
from shopstrata.gold.validation import VALIDATION_TABLE, check_mart
from shopstrata.runtime import map_concurrently
from shopstrata.shop import Shop
from shopstrata.silver.tables import SILVER_TABLES, write_table
from shopstrata.sources.lakehouse import GOLD, SILVER

log = logging.getLogger(__name__)


class DerivedTable(NamedTuple):
    layer: str
    table: str
    write: Callable[[Shop], object]


# Tables in each tier depend only on tables in earlier tiers.
REFRESH_TIERS = (
    [
        DerivedTable(SILVER, table.name, partial(write_table, table=table))
        for table in SILVER_TABLES
    ],
    [
        DerivedTable(GOLD, dim.table, partial(write_dimension, dimension=dim))
        for dim in DIMENSIONS
    ],
    [
        DerivedTable(GOLD, MART_TABLE, write_mart),
        *(
            DerivedTable(GOLD, fact.table, partial(write_fact, fact=fact))
            for fact in FACTS
        ),
    ],
    [DerivedTable(GOLD, VALIDATION_TABLE, check_mart)],
)


def refresh_stale_tables(shop: Shop) -> list[str]:
    """Rebuild missing or stale silver and gold tables and return their names."""
    refreshed_tables = []
    for tier in REFRESH_TIERS:
        stale_targets = [
            target for target in tier if not shop.is_fresh(target.layer, target.table)
        ]
        map_concurrently(
            shop.lake.spark, lambda target: target.write(shop), stale_targets
        )
        refreshed_tables += [target.table for target in stale_targets]
    log.info("Refreshed %s", ", ".join(refreshed_tables) or "nothing")
    return refreshed_tables
