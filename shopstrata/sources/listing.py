"""List files in the landing zone without reading their contents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.runtime import create_small_dataframe
from shopstrata.sources.files import HadoopFileSystem


def list_files(spark: SparkSession, base_path: str) -> DataFrame:
    """List data files recursively with their relative path segments (``steps``) and ``bytes``."""
    prefix = HadoopFileSystem(spark).qualified(base_path).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base_path)
    )
    return files_df.select(
        F.split(F.substr("path", F.lit(len(prefix) + 1)), "/").alias("steps"),
        F.col("length").alias("bytes"),
    )


def folder_sizes(spark: SparkSession, base_path: str) -> DataFrame:
    """Return the file count and total size for each top-level entry in ``base_path``."""
    return (
        list_files(spark, base_path)
        .groupBy(F.expr("steps[0] AS folder"))
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def folder_manifest(
    spark: SparkSession, base_path: str, mapped_folders: Iterable[str]
) -> DataFrame:
    """Report whether each folder in ``base_path`` or ``mapped_folders`` is ready to load.

    ``csv_files`` counts the exports directly in the folder whose names end in ``.csv``, whether
    single files or folders of part files. ``first_csv`` is the first such name in sort order.
    ``status`` is 'unmapped', 'no_csv' or 'ready'.
    """
    mapped_folders = set(mapped_folders)
    names = sorted(mapped_folders.union(HadoopFileSystem(spark).subfolders(base_path)))
    folders_df = create_small_dataframe(
        spark,
        [(name, name in mapped_folders) for name in names],
        "folder string, is_mapped boolean",
    )
    exports_df = (
        list_files(spark, base_path)
        .selectExpr("steps[0] AS folder", "get(steps, 1) AS export")
        .filter("endswith(export, '.csv')")
        .groupBy("folder")
        .agg(
            F.count_distinct("export").alias("csv_files"),
            F.min("export").alias("first_csv"),
        )
    )
    status = first_flag(
        unmapped="NOT is_mapped", no_csv="first_csv IS NULL", ready="true"
    )
    return (
        folders_df.join(exports_df, "folder", "left")
        .fillna(0, "csv_files")
        .select("folder", "csv_files", "first_csv", status.alias("status"))
    )
