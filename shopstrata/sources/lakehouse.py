"""Read and write named tables in the bronze, silver and gold layers."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstrata.config import LakehouseConfig, build_config, parse_settings
from shopstrata.operators.joins import union_all
from shopstrata.runtime import new_scratch_path, create_small_dataframe
from shopstrata.sources.files import HadoopFileSystem
from shopstrata.sources.table_folders import TableFolder

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

LAYER_DESCRIPTIONS = {
    BRONZE: "Sources as they landed, with an ingest stamp",
    SILVER: "One typed row per entity or event, with quality flags",
    GOLD: "Dimensions, facts, the customer mart and reports",
}

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"

Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. ``ignored`` is true if mode 'ignore' skipped an existing table."""

    table: str
    rows: int
    measures: dict[str, object] = field(default_factory=dict)
    ignored: bool = False


def _new_load_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class TableState:
    """Table metadata: data location, schema, partitioning and lineage."""

    folder: str
    schema: dict
    partition_by: str | None = None
    built_from: Mapping[str, str] = field(
        default_factory=dict
    )  # load ID of each upstream source
    load_id: str = field(
        default_factory=_new_load_id
    )  # changes whenever the data changes
    staged: str | None = None  # staging folder that serves reads during a rewrite
    replaced: list[str] | None = (
        None  # partitions the staged data replaces; None means all
    )


class Lakehouse:
    """Reads and writes the tables of a configured lakehouse.

    Each table's folder is the source of truth, so its contents are unaffected by a new session or
    another lakehouse with the same schema names. Tables are also registered in the catalog for
    SQL access.
    """

    def __init__(self, spark: SparkSession, config: LakehouseConfig):
        self.spark = spark
        self.config = config
        self.files = HadoopFileSystem(spark)
        self._root = self.files.qualified(config.root)
        self._created_layers: set[str] = set()
        self._entered: dict[str, str] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def configured(cls, spark: SparkSession, path: str) -> Lakehouse:
        """Create a lakehouse from a config file on any file system that Spark can read."""
        return cls(
            spark,
            build_config(parse_settings(HadoopFileSystem(spark).read_text(path), path)),
        )

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> Lakehouse:
        """Create an empty lakehouse with unique schema names in the shared scratch space."""
        root = new_scratch_path(spark, "lakehouse")
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        settings = {"default_codec": "zstd", **settings}
        return cls(spark, LakehouseConfig(root, schema_prefix=prefix, **settings))

    def schema_name(self, layer: str) -> str:
        config = self.config
        return (
            f"{config.catalog}.{config.schema_prefix}{getattr(config.schemas, layer)}"
        )

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.schema_name(layer)}.{table}"

    def table_path(self, layer: str, table: str) -> str:
        return f"{self._root}/{layer}/{table}"

    def data_path(self, layer: str, table: str) -> str:
        """Return the path of an existing table's data folder."""
        return self._home(layer, table).path_of(self._stored_state(layer, table).folder)

    def create_schema(self, layer: str) -> None:
        if layer not in self._created_layers:
            location = f"{self._root}/{layer}".replace("'", r"\'")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)} "
                f"COMMENT '{LAYER_DESCRIPTIONS[layer]}' LOCATION '{location}'"
            )
            self._created_layers.add(layer)

    def set_up(self) -> DataFrame:
        """Create the schemas, landing zone and checkpoint folder if missing; list the schemas."""
        self.files.make_folder(self.config.landing_path())
        self.files.make_folder(self.config.checkpoint_path())
        schema_rows = []
        for layer in LAYER_DESCRIPTIONS:
            self.create_schema(layer)
            schema = self.spark.catalog.getDatabase(self.schema_name(layer))
            schema_rows.append((schema.name, schema.description, schema.locationUri))
        return create_small_dataframe(
            self.spark, schema_rows, "name string, purpose string, location string"
        )

    def state(self, layer: str, table: str) -> TableState | None:
        state_dict = self._home(layer, table).state()
        return state_dict and TableState(**state_dict)

    def exists(self, layer: str, table: str) -> bool:
        return self._home(layer, table).state() is not None

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the latest committed version and register it in the current session's catalog."""
        state = self._stored_state(layer, table)
        self._enter_in_catalog(layer, table, state)
        latest_df = self._load(layer, table, state, state.staged or state.folder)
        if state.staged is None or state.replaced is None:
            return latest_df
        partition_value = F.coalesce(
            F.col(state.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        existing_df = self._load(layer, table, state, state.folder)
        return existing_df.filter(~partition_value.isin(state.replaced)).union(
            latest_df
        )

    def write(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        *,
        mode: str = "overwrite",
        partition_by: str | None = None,
        measures: Iterable[Column] = (),
        built_from: Mapping[str, str] | None = None,
        layout: Layout | None = None,
    ) -> WriteResult:
        """Write ``df`` using one of the ``SAVE_MODES``. A failed write leaves the data unchanged.

        The row count and any additional aggregate ``measures`` are observed during the write, so
        they match the stored data exactly and need no second scan. ``layout`` distributes rows
        across write tasks, overriding the default rebalancing.
        """
        name = self.table_name(layer, table)
        table_folder = self._home(layer, table)
        if mode not in SAVE_MODES:
            raise ValueError(f"The save mode must be one of {SAVE_MODES}.")
        state = None if mode == "overwrite" else self.state(layer, table)
        if state and mode == "ignore":
            return WriteResult(name, 0, ignored=True)
        if state and mode == "errorifexists":
            raise FileExistsError(f"{name} already exists.")

        observation = Observation()

        def write_with_metrics(df: DataFrame, state: TableState) -> None:
            observed_df = _apply_layout(df, state, layout).observe(
                observation, F.count("*").alias("rows"), *measures
            )
            path = table_folder.path_of(state.folder)
            self._writer(observed_df).save(
                path, mode="append", partitionBy=state.partition_by
            )

        if state:
            schema = StructType.fromJson(state.schema)
            if sorted(df.columns) != sorted(schema.names):
                raise ValueError(
                    f"{name} has the columns {schema.names}, not {df.columns}."
                )
            # Invalidate downstream tables first, in case the job fails partway through.
            state = replace(self.finish_rewrite(layer, table), load_id=_new_load_id())
            self._commit(layer, table, state)
            write_with_metrics(df.to(schema.toNullable()), state)
        else:
            with table_folder.new_folder() as folder:
                state = TableState(
                    folder, _stored_schema(df, partition_by), partition_by
                )
                write_with_metrics(df, state)
        state = replace(state, load_id=_new_load_id(), built_from=built_from or {})
        self._commit(layer, table, state)
        metrics = observation.get
        log.info("Wrote %d rows to %s", metrics["rows"], name)
        return WriteResult(name, metrics.pop("rows"), metrics)

    def store(
        self, layer: str, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.write(layer, table, df, partition_by=partition_by)
        return self.read(layer, table)

    def stream_path(self, layer: str, table: str, df: DataFrame) -> str:
        """Return the file sink path for streaming ``df``, creating the table if needed."""
        state = self.state(layer, table)
        if state is None:
            with self._home(layer, table).new_folder() as folder:
                state = TableState(folder, {})
        if state.schema != (schema := _stored_schema(df, None)):
            self._commit(layer, table, replace(state, schema=schema))
        return self.data_path(layer, table)

    def rewrite(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        same_rows: bool = False,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the given ``partitions``, or the whole table, in place with ``df``.

        ``df`` may read from the table itself. The data is staged and committed first, and reads
        use the staged copy until the table's own files have been replaced. An interrupted rewrite
        therefore exposes either all the old rows or all the new ones. With ``same_rows``,
        downstream tables aren't invalidated. If a ``layout`` is given, the staged data is
        partitioned so the layout can read each partition separately.
        """
        state = self._stored_state(layer, table)
        table_folder = self._home(layer, table)
        partition_col = state.partition_by if layout else None
        with table_folder.new_folder() as staging_folder:
            conformed_df = df.to(StructType.fromJson(state.schema).toNullable())
            self._writer(conformed_df).save(
                table_folder.path_of(staging_folder),
                mode="append",
                partitionBy=partition_col,
            )
        state = replace(
            self.finish_rewrite(layer, table),
            staged=staging_folder,
            replaced=None if partitions is None else sorted(partitions),
            load_id=state.load_id if same_rows else _new_load_id(),
        )
        self._commit(layer, table, state)
        self.finish_rewrite(layer, table, layout)

    def finish_rewrite(
        self, layer: str, table: str, layout: Layout | None = None
    ) -> TableState:
        """Complete any pending rewrite by overwriting the old data with the staged data."""
        state = self._stored_state(layer, table)
        if state.staged is None:
            return state
        path = self.data_path(layer, table)
        staged_df = self._load(layer, table, state, state.staged)
        partition_col = state.partition_by
        overwrite_mode = "static" if state.replaced is None else "dynamic"
        writer = self._writer(_apply_layout(staged_df, state, layout))
        writer.save(
            path,
            mode="overwrite",
            partitionBy=partition_col,
            partitionOverwriteMode=overwrite_mode,
        )
        if state.replaced:
            # Dynamic partition overwrite skips partitions with no new rows, so clear those here.
            staged_partitions = (
                staged_df.select(F.col(partition_col).cast("string"))
                .distinct()
                .collect()
            )
            for value in set(state.replaced) - {
                row[0] or NULL_PARTITION for row in staged_partitions
            }:
                partition_path = f"{path}/{partition_col}={quote(value, safe=' ')}"
                self._writer(staged_df.drop(partition_col).limit(0)).save(
                    partition_path, mode="overwrite"
                )
        state = replace(state, staged=None, replaced=None)
        self._commit(layer, table, state)
        return state

    def superseded_folders(self, layer: str, table: str | None = None) -> list[str]:
        """List the obsolete data folders that earlier runs left in a table or a whole layer.

        A run only deletes folders it created, so these are left for their owner to clean up.
        """
        tables = [table] if table else self.files.subfolders(f"{self._root}/{layer}")
        return [
            path for name in tables for path in self._home(layer, name).superseded()
        ]

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each (layer, table) pair, in one job."""
        return union_all(
            self.read(layer, table).select(
                F.lit(table).alias("table_name"), F.count("*").alias("row_count")
            )
            for layer, table in tables
        )

    def _home(self, layer: str, table: str) -> TableFolder:
        return TableFolder(self.files, self.table_path(layer, table))

    def _stored_state(self, layer: str, table: str) -> TableState:
        if state := self.state(layer, table):
            return state
        raise LookupError(f"{self.table_name(layer, table)} hasn't been built yet.")

    def _load(
        self, layer: str, table: str, state: TableState, folder: str
    ) -> DataFrame:
        path = self._home(layer, table).path_of(folder)
        schema = StructType.fromJson(state.schema)
        return self.spark.read.load(path, self.config.table_format, schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.config.table_format)
        if self.config.table_format != "parquet":
            return writer
        codec = self.spark.conf.get(_PARQUET_CODEC_SETTING, self.config.default_codec)
        return writer.option("compression", codec)

    def _commit(self, layer: str, table: str, state: TableState) -> None:
        self._home(layer, table).commit(
            asdict(state), filter(None, [state.folder, state.staged])
        )
        self._enter_in_catalog(layer, table, state)

    def _enter_in_catalog(self, layer: str, table: str, state: TableState) -> None:
        """Register the table at its current data folder, unless another table uses the name."""
        catalog = self.spark.catalog
        name = self.table_name(layer, table)
        table_folder = self._home(layer, table)
        path = table_folder.path_of(state.folder)
        with self._catalog_lock:
            registered_path = self._entered.get(name) or self._catalog_location(name)
            if registered_path == path:
                catalog.refreshTable(name)
            elif registered_path is None or registered_path.startswith(
                f"{table_folder.path}/"
            ):
                self.create_schema(layer)
                if registered_path:
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                schema = StructType.fromJson(state.schema)
                catalog.createTable(name, path, self.config.table_format, schema)
                registered_path = path
            elif name not in self._entered:
                log.warning(
                    "The catalog lists %s at %s, so SQL can't reach %s",
                    name,
                    registered_path,
                    path,
                )
            self._entered[name] = registered_path

    def _catalog_location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        return (
            self.files.qualified(details["Location"])
            if "Location" in details
            else "no folder"
        )


def _stored_schema(df: DataFrame, partition_by: str | None) -> dict:
    """Return the schema of ``df`` as it will be read back, with the partition column last."""
    fields = sorted(df.schema, key=lambda column: column.name == partition_by)
    return StructType(fields).jsonValue()


def _apply_layout(df: DataFrame, state: TableState, layout: Layout | None) -> DataFrame:
    if layout:
        return layout(df)
    # Rebalance to avoid small files while still splitting oversized partitions.
    return df.hint("rebalance", state.partition_by) if state.partition_by else df
