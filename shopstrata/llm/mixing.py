"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a fixed sampling hash (the ``draw`` column). To upsample a source to 1.3 times
its size, every document is included once, plus once more if its hash is below a threshold. The
threshold comes from a histogram of word counts over the leading hash bits; only the bucket where
the budget is exhausted is refined using the next bits. This avoids sorting documents or collecting
a source in a single task, and the mix for a smaller budget is a subset of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.corpus import KEYED_ROW_BYTES, text_or_empty
from shopstrata.operators.joins import broadcast_if_small, lookup_join, union_all
from shopstrata.operators.ranking import number_rows
from shopstrata.runtime import checkpointed, materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    return F.shiftrightunsigned(doc_hash, 64 - SAMPLING_HASH_BITS).alias("draw")


def _copy_count() -> Column:
    return F.expr("int(epochs) + int(draw < threshold)")


def _broadcast_sources_if_small(sources: DataFrame) -> DataFrame:
    name_bytes = F.zeroifnull(F.octet_length(F.col("key.source").cast("string")))
    return broadcast_if_small(sources, KEYED_ROW_BYTES + 2 * name_bytes)


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def _allocate_capped_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(cap, weight * words_per_weight)
            return sources.withColumns({"share": F.lit(float(share)), "target": target})
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_sampling_thresholds(doc_stats: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that samples about ``wanted`` words per ``key`` and ``share``."""
    candidates = doc_stats.filter("size > 0").select(_source_key(), "draw", "size")
    search_state = budgets.withColumn("prefix", F.lit(0).cast("long"))
    cumulative_window = Window.partitionBy("key", "prefix").orderBy("bucket")
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            candidates.groupBy("key", "bucket")
            .agg(
                *map(
                    F.expr,
                    ("sum(size) AS words", "min(draw) AS low", "max(draw) AS high"),
                )
            )
            .withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
            .withColumn(
                "before", F.sum("words").over(cumulative_window) - F.col("words")
            )
        )
        search_state = checkpointed(
            search_state.select("key", "share", "wanted", "prefix")
            .join(histogram, ["key", "prefix"])
            .filter("before <= wanted AND wanted < before + words")
            .withColumns(
                {"wanted": F.expr("wanted - before"), "prefix": F.col("bucket")}
            )
        )
        if search_state.filter("low < high").count() == 0:
            break
        boundary_buckets = _broadcast_sources_if_small(
            search_state.select("key", "bucket")
        )
        candidates = checkpointed(
            lookup_join(candidates, boundary_buckets, ["key", "bucket"], "semi")
        )
    return search_state.selectExpr(
        "key", "share", "low + int(2 * wanted > words) AS threshold"
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets the number of copies of each document for one or more budgets."""

    measured: DataFrame
    quotas: DataFrame
    shares: tuple[float, ...]
    seed: int

    def allocation(self, share: float) -> DataFrame:
        """Return each document's size, source size and target, sampled words and copy count."""
        copies = F.when(F.col("size") > 0, _copy_count()).otherwise(0)
        return self._with_quota(self.measured.select("*", _source_key()), share).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, documents: DataFrame, share: float) -> DataFrame:
        """Resample the ``documents`` the plan was built from, returning one row per copy."""
        keyed_docs = documents.filter(F.col("text").rlike(WORD_PATTERN)).select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        repeats = F.explode(F.array_repeat(F.lit(True), _copy_count()))
        return (
            self._with_quota(keyed_docs, share).select("row", repeats).select("row.*")
        )

    def _with_quota(self, df: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"The mix was planned for the shares {self.shares}, not for {share}."
            )
        return lookup_join(
            df,
            _broadcast_sources_if_small(self.quotas.filter(F.col("share") == share)),
            "key",
            "inner",
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per budget in ``shares``, each given as a multiple of the corpus word count.

    ``weights`` has the columns ``source`` and ``weight``. A source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Documents are never split, regardless of length, so a source deviates from its target by at
    most half a document plus half a word.

    A null source is treated as a separate source. Sources without a positive weight are excluded,
    and a source with several weights uses the largest. Null or blank texts have size 0 and are
    never sampled. Rows with the same id (including null) and text share a sampling hash: each
    counts towards the size, and they are sampled together. Other columns pass through
    ``MixPlan.apply`` unchanged. Empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_stats = materialize_to_parquet(
        documents.select("doc_id", "source", word_count, _sampling_hash(seed))
    )
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpointed(
        doc_stats.groupBy(_source_key())
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budgets = (
        union_all(
            _allocate_capped_targets(sources, share, max_epochs)
            for share in set(shares)
        )
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("goal div greatest(source_size, 1)"))
        .withColumn("wanted", F.expr("goal - epochs * source_size"))
    )
    quotas = budgets.join(
        _compute_sampling_thresholds(doc_stats, budgets), ["key", "share"], "left"
    ).selectExpr(
        "key",
        "share",
        "source_size",
        "target",
        "epochs",
        "zeroifnull(threshold) AS threshold",
    )
    return MixPlan(doc_stats, checkpointed(quotas), tuple(shares), seed)
