"""Generate a synthetic clickstream of any size on the executors, without a shuffle.

Events are generated in batches. Each batch contains numbered sessions that follow the purchase
funnel, truncated to the batch size or padded with standalone noise events. Session numbers restart
in every batch, so ``session_id`` doesn't uniquely identify a visit, as in real traffic.

Every random value is a hash of the seed and the event's position. The output is therefore
deterministic across clusters, partitionings and task retries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstrata.config import GeneratorSettings
from shopstrata.functions.times import timestamp_ntz_literal
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.schemas import DEVICES

log = logging.getLogger(__name__)

# Traffic parameters: the first steps of each session, and inclusive ranges for random values.
SESSION_FUNNEL = ("page_view", "page_view", "add_to_cart", "checkout", "purchase")
BASE_START_TIME = datetime(2024, 1, 1)
START_OFFSET_MINUTES_RANGE = (0, 500_000)
STEP_SECONDS_RANGE = (15, 180)
NOISE_SESSION_ID_RANGE = (1, 500_000)
REFERRER_SITE_ID_RANGE = (1, 1_000)
REFERRER_PAGE_ID_RANGE = (1, 100)


def generate_events(spark: SparkSession, settings: GeneratorSettings) -> DataFrame:
    """Return events with ``batch_no``, ``event_no``, ``is_noise`` and eight clickstream fields."""

    def random_int(
        salt: str, low: int, high: int, key: Column | str = "event_no"
    ) -> Column:
        hash_value = F.xxhash64(F.lit(settings.seed), F.lit(salt), "batch_no", key)
        return low + F.pmod(hash_value, high - low + 1)

    def random_choice(salt: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), random_int(salt, 0, len(values) - 1).cast("int")
        )

    def build_session_steps(session_no: Column) -> Column:
        min_events = settings.events_per_session_min
        max_events = settings.events_per_session_max
        length = random_int("length", min_events, max_events, key=session_no).cast(
            "int"
        )
        return F.transform(
            F.array_repeat(session_no, length),
            lambda number, step: F.struct(
                number.alias("session_no"), step.alias("step")
            ),
        )

    # Every session has at least one event, so a batch needs at most batch_size sessions.
    num_sessions = min(settings.num_sessions, settings.batch_size)
    session_numbers = F.expr(f"slice(sequence(1, {num_sessions}), 1, {num_sessions})")
    event_slots_df = (
        _plan_batches(spark, settings)
        .withColumn(
            "steps",
            F.slice(
                F.flatten(F.transform(session_numbers, build_session_steps)), 1, "size"
            ),
        )
        .selectExpr(
            "batch_no",
            "posexplode(concat(steps, array_repeat(NULL, size - size(steps))))",
        )
        .selectExpr(
            "batch_no", "pos + 1 AS event_no", "col IS NULL AS is_noise", "col.*"
        )
        .withColumn("visit", F.expr("coalesce(session_no, -event_no)"))
    )

    event_types = list(settings.event_types)
    funnel = [step for step in SESSION_FUNNEL if step in event_types] or event_types
    start_secs = 60 * random_int("start", *START_OFFSET_MINUTES_RANGE, key="visit")
    event_secs = start_secs + F.zeroifnull("step") * random_int(
        "pause", *STEP_SECONDS_RANGE
    )
    event_at = timestamp_ntz_literal(BASE_START_TIME) + event_secs.cast(
        "interval second"
    )
    referrer_url = F.concat(
        _prefixed_id("https://www.site", random_int("site", *REFERRER_SITE_ID_RANGE)),
        _prefixed_id(".example/page", random_int("page", *REFERRER_PAGE_ID_RANGE)),
    )
    session_no = F.coalesce(
        "session_no", random_int("session", *NOISE_SESSION_ID_RANGE)
    )
    event_key = F.concat_ws(":", F.lit(str(settings.seed)), "batch_no", "event_no")
    fields = {
        "event_id": _as_uuid(F.md5(event_key)),
        "session_id": _prefixed_id("sess_", session_no),
        "user_id": _prefixed_id(
            "user_", random_int("user", 1, settings.num_users, key="visit")
        ),
        "event_type": F.coalesce(
            F.get(F.lit(funnel), "step"), random_choice("type", event_types)
        ),
        "product_id": _prefixed_id(
            "prod_", random_int("product", 1, settings.num_products)
        ),
        "event_time": F.replace(event_at.cast("string"), F.lit(" "), F.lit("T")),
        "device": random_choice("device", DEVICES),
        "referrer": F.when(random_int("referred", 0, 1) == 1, referrer_url),
    }
    return event_slots_df.withColumns(fields).select(
        "batch_no", "event_no", "is_noise", *fields
    )


def _plan_batches(spark: SparkSession, settings: GeneratorSettings) -> DataFrame:
    """Return ``batch_no`` and ``size`` per batch, with up to about 1M events per partition."""
    num_events = settings.num_events
    batch_size = settings.batch_size
    num_batches = math.ceil(num_events / batch_size)
    num_tasks = max(spark.sparkContext.defaultParallelism, num_events // 1_000_000)
    return spark.range(
        0, num_batches, numPartitions=max(1, min(num_batches, num_tasks))
    ).selectExpr(
        "int(id + 1) AS batch_no",
        f"int(least({batch_size}, {num_events} - id * {batch_size})) AS size",
    )


def _prefixed_id(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value.cast("string"))


def _as_uuid(digest: Column) -> Column:
    """Format an MD5 digest as a name-based (version 3) UUID."""
    version = _prefixed_id("3", digest.substr(14, 3))
    variant = _prefixed_id("8", digest.substr(18, 3))
    groups = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        version,
        variant,
        digest.substr(21, 12),
    )
    return F.concat_ws("-", *groups)


def land_clickstream(
    lake: Lakehouse, settings: GeneratorSettings | None = None
) -> tuple[str, int]:
    """Overwrite the clickstream landing folder with generated events; return the path and count."""
    settings = settings or lake.config.generator
    path = lake.config.landing_path(lake.config.clickstream.subpath)
    observation = Observation()
    (
        generate_events(lake.spark, settings)
        .drop("batch_no", "event_no", "is_noise")
        .withColumnRenamed("event_time", "timestamp")
        .observe(observation, F.count("*").alias("events"))
        .write.option("maxRecordsPerFile", settings.batch_size)
        .json(path, mode="overwrite")
    )
    event_count = observation.get["events"]
    log.info("Landed %d generated events in %s", event_count, path)
    return path, event_count


def generate_clickstream_landing(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Land and return synthetic events for load testing, matching the shop's real event count."""
    shop = open_shop(spark, source)
    settings = replace(
        shop.lake.config.generator, num_events=shop.raw("clickstream").count()
    )
    land_clickstream(shop.export_lake(), settings)
    return generate_events(spark, settings)
