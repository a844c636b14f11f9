"""Spark session utilities: shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

# Omit the stage ID from generated class names so code shared by stages is compiled only once.
CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

SESSION_SETTINGS = {
    **CODEGEN_REUSE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_package_lock = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs don't require these settings."""
    builder = SparkSession.builder.appName("shopstrata")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shopstrata-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temporary_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _new_temporary_folder(spark: SparkSession, prefix: str) -> str:
    temp_dir = new_scratch_path(spark, prefix)
    HadoopFileSystem(spark).make_temporary_folder(temp_dir)
    return temp_dir


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files, kept until the application ends, and read back.

    Prefer this to ``checkpointed`` for large rows or reads that benefit from column pruning.
    """
    spark = rows.sparkSession
    path = f"{_new_temporary_folder(spark, 'spool')}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        fs = HadoopFileSystem(spark)
        zip_path = fs.qualified(
            f"{_new_temporary_folder(spark, 'code')}/{package_dir.name}.zip"
        )
        fs.publish(zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_to.add(sc.applicationId)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs use cores large ones leave idle.

    Results follow the order of ``items``. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small config or report DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
