"""Queries that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.corpus import read_table
from shopstrata.llm.credentials import CREDENTIAL_PARTS, find_credentials
from shopstrata.llm.line_dedup import dedup_lines
from shopstrata.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from shopstrata.llm.neighbours import nearest_neighbours
from shopstrata.llm.packing import PackingConfig, pack_documents
from shopstrata.llm.pii import PII_DETECTORS, sanitise
from shopstrata.llm.quality import fit_quality
from shopstrata.llm.simhash import find_near_duplicate_groups
from shopstrata.llm.tokenizing import get_tokenizer_path
from shopstrata.llm.toxicity import fit_toxicity

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
PACKING_CONFIG = PackingConfig(
    1024, unpadded_lengths=tuple(1 << power for power in range(10))
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7
QUERY_EVERY, NEIGHBOURS = 20, 20


def to_hex(number: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the ids, excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        [MIX_SHARE],
        MAX_EPOCHS,
    )


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Return the position, token ids and token checksum of each packed document chunk."""
    return pack_documents(
        documents, get_tokenizer_path(TOKENIZER), END_ID, PACKING_CONFIG
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
        "token_ids",
    )


def _span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Return counts and a digest of the spans detected by pattern alone, plus all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII and the terms that reveal it, and sanitise every text."""
    sanitised = sanitise(read_table(spark, folder, "documents"))
    summary = _span_summary([detector.kind for detector in PII_DETECTORS])
    return sanitised.select("doc_id", *summary, F.col("text").alias("sanitised_text"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, in order, into sequences of up to 1,024 tokens."""
    return build_packing_layout(read_table(spark, folder, "documents")).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the size of the corpus."""
    return plan_default_mix(read_table(spark, folder, "documents")).allocation(
        MIX_SHARE
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, folder, "toxic"))
    return _select_predictions(model.score(documents), TOXICITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS).neighbours


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, read_training_labels(spark, folder, "quality"))
    return _select_predictions(model.score(documents), QUALITY_THRESHOLD)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets, as well as lower-confidence credential parts that occur close together."""
    detections = find_credentials(read_table(spark, folder, "documents"))
    strong_kinds = [part.detector.kind for part in CREDENTIAL_PARTS if part.is_strong]
    return detections.select("doc_id", *_span_summary(strong_kinds))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the lines that differ from an earlier line by at most one word."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(documents, report_as="removed").select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed"),
        F.array_join(F.col("removed").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )
