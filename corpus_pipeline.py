"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns, whatever they are.
Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.corpus import read_table
from shopstrata.llm.line_dedup import dedup_lines
from shopstrata.llm.quality import fit_quality
from shopstrata.llm.simhash import drop_near_duplicates
from shopstrata.runtime import build_session, materialize_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is scored only on its full text, with null treated as empty. Rows that score exactly
    the threshold are kept. If there are no labels, all rows are kept.
    """
    model = fit_quality(docs, queries.read_training_labels(spark, sf_dir, "quality"))
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty, and null text stays null. Null ids sort
    last, and rows with the same id and text are treated as one document.
    """
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Null and blank texts form a single cluster. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to two times, keeping its id, to meet its source's target.

    Null is a separate source. Texts with no words are dropped; duplicate rows are sampled equally.
    """
    return queries.plan_default_mix(docs).apply(docs, queries.MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences; ``copy_no`` distinguishes rows with the same id.

    Null text is treated as empty, long texts span multiple sequences, and null ids sort last.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
