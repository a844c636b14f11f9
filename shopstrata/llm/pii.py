"""Information-theoretic sanitisation of personally identifiable information (PII).

Protected entities are detected with regular expressions. Masking them isn't enough if the
surrounding words still identify the entity, so disclosure risk is estimated for each term from
corpus statistics. With probabilities measured as fractions of all documents, the fraction of an
entity c's information content that a term t discloses is:

    disclosure = PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

It is 0 if the two are independent and 1 if t never occurs without c (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016).

The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.corpus import text_or_empty
from shopstrata.llm.spans import (
    Detector,
    detect_spans,
    let,
    find_match_spans,
    select_span_fields,
    rewrite,
    with_previous_max_end,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import checkpointed, materialize_to_parquet

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
STEM_LENGTH = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, clue=r"\.[0-9]"
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def _distinct_terms() -> Column:
    terms = F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0)
    return F.explode(F.array_distinct(F.transform(terms, F.lower))).alias("term")


def _find_frequent_mentions(pii_docs: DataFrame, min_support: int) -> DataFrame:
    """Return (``digest``, ``entity``) rows for entities in at least ``min_support`` distinct texts.

    Entities that occur in exactly the same texts, as on a mailing list, have the same statistics.
    Only one representative is kept, so a list of n people with n names yields n pairs, not n².
    """
    entities = F.transform(
        "found", lambda span: F.concat_ws(":", span["kind"], F.lower(span["value"]))
    )
    mentions = checkpointed(
        pii_docs.select("digest", F.explode(F.array_distinct(entities)).alias("entity"))
        .groupBy("digest", "entity")
        .agg(F.count("*").alias("copies"))
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_documents"),
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("digest")).alias("texts"),
        )
        .filter(F.col("support") >= min_support)
        .groupBy("texts", "support", "entity_documents")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "entity_documents")
    )
    return lookup_join(mentions, representatives, "entity", "inner")


def _compute_document_frequencies(texts: DataFrame, min_support: int) -> DataFrame:
    return (
        texts.select(_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("term_documents"))
        .filter(F.col("term_documents") >= min_support)
    )


def _max_document_frequency(num_docs: float, threshold: float) -> Column:
    """Return an upper bound on the document frequency of a term that discloses the entity.

    A term can't co-occur with an entity more often than the entity occurs, so p(t) is at most
    p(c) ** threshold.
    """
    return F.ceil(num_docs * F.pow(F.col("entity_documents") / num_docs, threshold))


def _find_disclosing_terms(
    pairs: DataFrame,
    doc_frequencies: DataFrame,
    num_docs: float,
    threshold: float,
    min_support: int,
) -> DataFrame:
    """Return ``entity``, ``term`` and ``stem_is_safe`` for pairs that reach the threshold."""
    stem = F.substring("term", 1, STEM_LENGTH).alias("stem")
    stem_frequencies = doc_frequencies.groupBy(stem).agg(
        F.max("term_documents").alias("stem_documents")
    )
    cooccurrences = (
        pairs.groupBy("entity", "entity_documents", "term", "term_documents")
        .agg(F.sum("copies").alias("joint_documents"), F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )

    entity_ic = F.log(num_docs / F.col("entity_documents"))
    pmi = entity_ic + F.log(F.expr("joint_documents / term_documents"))
    pmi_threshold = threshold * entity_ic
    # A stem is at least as frequent as any of its terms, and its PMI can't exceed its own IC.
    stem_ic = F.log(num_docs / F.col("stem_documents"))
    stem_is_safe = (F.length("term") > STEM_LENGTH) & (stem_ic < pmi_threshold)
    disclosing_pairs = cooccurrences.filter((entity_ic > 0) & (pmi >= pmi_threshold))
    return lookup_join(
        disclosing_pairs.select("*", stem), stem_frequencies, "stem", "inner"
    ).select("entity", "term", stem_is_safe.alias("stem_is_safe"))


def _find_term_spans(
    texts: DataFrame, pii_docs: DataFrame, threshold: float, min_support: int, rank: int
) -> DataFrame:
    """Return the spans of terms that disclose one of a text's entities, as ``added`` by ``digest``.

    Terms too frequent to disclose an entity are pruned, which eliminates most pairs without
    changing the result. The join hints stop Spark from broadcasting exploded terms based on the
    size of the compressed texts.
    """
    num_docs = float(texts.count())
    max_frequency = _max_document_frequency(num_docs, threshold)
    doc_frequencies = materialize_to_parquet(
        _compute_document_frequencies(texts, min_support)
    )
    mentions = checkpointed(_find_frequent_mentions(pii_docs, min_support))
    frequency_limits = mentions.groupBy("digest").agg(
        F.max(max_frequency).alias("ceiling")
    )
    candidate_texts = lookup_join(
        pii_docs.select("digest", "text"), mentions, "digest", "semi"
    ).distinct()
    candidate_texts = materialize_to_parquet(
        candidate_texts.join(frequency_limits.hint("shuffle_hash"), "digest")
    )
    terms = candidate_texts.select("digest", "ceiling", _distinct_terms()).hint("merge")
    rare_terms = materialize_to_parquet(
        lookup_join(terms, doc_frequencies, "term", "inner").filter(
            "term_documents <= ceiling"
        )
    )
    pairs = lookup_join(rare_terms.hint("merge"), mentions, "digest", "inner")
    pairs = pairs.filter(F.col("term_documents") <= max_frequency)
    disclosing_terms = _find_disclosing_terms(
        pairs, doc_frequencies, num_docs, threshold, min_support
    )
    terms_to_redact = (
        lookup_join(pairs.hint("merge"), disclosing_terms, ["entity", "term"], "inner")
        .groupBy("digest", "term")
        .agg(F.bool_and("stem_is_safe").alias("stem_is_safe"))
    )
    occurrences = candidate_texts.select(
        "digest", F.inline(find_match_spans(F.col("text"), TERM_PATTERN))
    )
    occurrences = occurrences.withColumn("term", F.lower("value"))
    generalised_term = F.concat(F.substring("value", 1, STEM_LENGTH), F.lit("*"))
    span = F.struct(
        "start",
        F.lit(rank).alias("rank"),
        "end",
        F.lit(TERM_KIND).alias("kind"),
        F.when(F.col("stem_is_safe"), generalised_term)
        .otherwise("")
        .alias("replacement"),
    )
    return (
        lookup_join(
            occurrences.hint("merge"), terms_to_redact, ["digest", "term"], "inner"
        )
        .groupBy("digest")
        .agg(F.collect_list(span).alias("added"))
    )


def sanitise(
    documents: DataFrame,
    detectors: Sequence[Detector] = PII_DETECTORS,
    threshold: float = 0.9,
    min_support: int = 2,
) -> DataFrame:
    """Redact PII, returning ``doc_id``, ``text`` and ``spans`` (kind, start, end, replacement).

    Entities found by ``detectors`` are replaced with a mask such as ``[EMAIL]``. In the same
    document, a term whose disclosure of a masked entity is at least ``threshold`` is generalised to
    its stem (``Spr*``) if the stem is provably below the threshold, and is removed otherwise. The
    term and entity must co-occur in at least ``min_support`` distinct texts, since a single
    co-occurrence makes any rare word look identifying.

    Each input row produces one output row and counts as one document, even if its id is duplicated
    or null. Identical texts get identical results, and documents without entities are unchanged.
    Null text is treated as empty, and long texts are never truncated. Spans with the same start are
    ordered by detector, with terms last. Other columns are ignored, and empty input produces an
    empty result.
    """
    texts = documents.select("doc_id", text_or_empty())
    scanned = texts.withColumn("found", detect_spans(F.col("text"), detectors))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    pii_docs = materialize_to_parquet(
        scanned.filter(F.size("found") > 0).select("*", digest)
    )
    term_spans = _find_term_spans(
        texts, pii_docs, threshold, min_support, len(detectors)
    )

    mask_spans = F.transform(
        "found",
        lambda span: span.dropFields("value").withField(
            "replacement", F.format_string("[%s]", F.upper(span["kind"]))
        ),
    )
    redaction_spans = F.filter(
        with_previous_max_end(
            F.sort_array(F.concat(mask_spans, F.coalesce("added", F.array())))
        ),
        lambda span: (span["rank"] < len(detectors)) | (span["end"] > span["covered"]),
    )
    spans = select_span_fields(redaction_spans, "kind", "start", "end", "replacement")
    sanitised = (
        lookup_join(pii_docs, term_spans, "digest")
        .select("doc_id", "text", spans.alias("spans"))
        .withColumn(
            "text", rewrite(F.col("text"), F.col("spans"), lambda s: s["replacement"])
        )
    )
    empty_spans = F.array().cast(sanitised.schema["spans"].dataType).alias("spans")
    return sanitised.union(
        scanned.filter(F.size("found") == 0).select("doc_id", "text", empty_spans)
    )
