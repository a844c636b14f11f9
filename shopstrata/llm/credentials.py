"""Secret scanning that links the parts of a credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as high-entropy tokens, usernames and URLs, are common
in ordinary text and are reported only when a complementary part occurs nearby in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.corpus import text_or_empty
from shopstrata.llm.spans import Detector, detect_spans, select_span_fields
from shopstrata.runtime import materialize_to_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MIN_ENTROPY_BITS = 3.7


class CredentialPart(NamedTuple):
    """A detector and the ``role`` its matches have in a credential.

    With ``is_strong``, a match is reported on its own. With ``stands_apart``, it isn't linked to
    overlapping matches: a high-entropy id inside a URL is the same text matched twice.
    """

    role: str
    detector: Detector
    is_strong: bool = False
    stands_apart: bool = False


def _make_assignment_detector(
    kind: str, name_pattern: str, value: str, min_length: int
) -> Detector:
    """Build a detector for ``name = value`` and ``"name": "value"`` with case-insensitive names."""
    pattern = rf"""(?i:{name_pattern})["']?\x20*+[:=]\x20*+["']?({value})"""
    return Detector(
        kind,
        pattern,
        lambda match: F.length(F.regexp_extract(match, pattern, 1)) >= min_length,
        clue="[:=]",
    )


def _is_high_entropy(value: Column) -> Column:
    """Check that a token has digits, mixed case and high Shannon entropy per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    is_mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return F.when(is_mixed, entropy >= MIN_ENTROPY_BITS).otherwise(False)


# Key names used for each credential part in config files and connection strings.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = "password|passwd|passphrase|(?<![a-z])(?:pass|pwd|pin)"
_LOGIN_NAMES = (
    "(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id)"
)
_HOST_NAMES = "(?<![a-z])(?:host(?:name)?|server|endpoint)"
_UNQUOTED_VALUE_PATTERN = r"""[^\s"';,]++"""
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}+={0,2}"

CREDENTIAL_PARTS = (
    CredentialPart(
        SECRET,
        _make_assignment_detector("assign", _SECRET_NAMES, "[A-Za-z0-9+/_.=-]++", 8),
        is_strong=True,
    ),
    CredentialPart(
        IDENTIFIER, Detector("access", "AKIA[A-Z0-9]{12,}+"), is_strong=True
    ),
    CredentialPart(
        SECRET, Detector("hex", "[0-9a-f]{32,}+"), is_strong=True, stands_apart=True
    ),
    CredentialPart(
        SECRET,
        _make_assignment_detector(
            "password", _PASSWORD_NAMES, _UNQUOTED_VALUE_PATTERN, 4
        ),
    ),
    CredentialPart(
        SECRET, Detector("userinfo", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", clue="@")
    ),
    CredentialPart(
        SECRET,
        Detector("random", _TOKEN_PATTERN, _is_high_entropy, clue="[0-9]"),
        stands_apart=True,
    ),
    CredentialPart(
        IDENTIFIER,
        _make_assignment_detector("login", _LOGIN_NAMES, _UNQUOTED_VALUE_PATTERN, 2),
    ),
    CredentialPart(
        ENDPOINT,
        _make_assignment_detector("host", _HOST_NAMES, _UNQUOTED_VALUE_PATTERN, 2),
    ),
    CredentialPart(
        ENDPOINT,
        Detector("url", r"""\b[a-z][a-z0-9+]{1,19}://[^\s"'<>]++""", clue="://"),
    ),
)

# A scope ends at a blank line, a ``[section]`` heading or the ``---`` between YAML documents.
_SCOPE_BREAK = Detector(
    "break", r"\n[\x20\t]*+(?:\[[^\]\n]++\]|---)?[\x20\t\r]*+(?=\n)"
)


def _extract_scoped_parts(
    scanned_df: DataFrame, parts: Sequence[CredentialPart]
) -> DataFrame:
    """Return one row per match with its ``scope``, dropping weak matches inside strong ones."""
    running_window = Window.partitionBy("row_id").orderBy("start", "rank")
    is_break = F.col("rank") == len(parts)
    attribute_cols = {
        name: F.get(F.lit([getattr(part, name) for part in parts]), "rank")
        for name in ("role", "is_strong", "stands_apart")
    }
    return (
        scanned_df.filter(F.array_min("found.rank") < len(parts))
        .select("row_id", F.inline("found"))
        .withColumns(attribute_cols)
        .withColumn("scope", F.count_if(is_break).over(running_window))
        .withColumn(
            "covered",
            F.max(F.when(F.col("is_strong"), F.col("end"))).over(running_window),
        )
        .filter(~is_break & F.expr("is_strong OR end > zeroifnull(covered)"))
    )


def _find_linked_parts(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Return weak matches with a complementary match within ``max_gap`` in the same scope.

    The interval join runs as an equi-join on bins of ``max_gap`` code points, so each match is
    compared only with nearby ones, regardless of how many the document contains.
    """
    bin_size = max(max_gap, 1)

    def explode_bins(margin: int) -> Column:
        start = F.greatest(F.col("start") - margin, F.lit(0))
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / bin_size), F.floor(end / bin_size))
        ).alias("stretch")

    candidate = F.struct("start", "end", "role", "stands_apart").alias("partner")
    candidates_df = matches_df.select("row_id", "scope", explode_bins(0), candidate)
    gap = F.expr("greatest(partner.start - end, start - partner.end)")
    is_complementary = (F.col("role") == SECRET) != (F.col("partner.role") == SECRET)
    may_overlap = F.expr("NOT (stands_apart OR partner.stands_apart)")
    return (
        matches_df.filter("NOT is_strong")
        .select("*", explode_bins(max_gap))
        .join(candidates_df, ["row_id", "scope", "stretch"])
        .filter(is_complementary & (gap <= max_gap) & (may_overlap | (gap >= 0)))
        .select(*matches_df.columns)
        .distinct()
    )


def find_credentials(
    documents_df: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_gap: int = 200,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, role) per document, never secret values.

    Strong parts are always reported. A weak secret needs an identifier or an endpoint within
    ``max_gap`` code points in its scope, and a weak identifier or endpoint needs a secret.

    Each input row is scanned independently and produces one output row, even with a duplicate or
    null id. Null text is treated as empty, and text is never truncated. Spans are sorted by start
    offset, then by position in ``parts``. Other columns are ignored, and empty input produces empty
    output.
    """
    detected_spans = detect_spans(
        F.col("text"), [*(part.detector for part in parts), _SCOPE_BREAK]
    )
    scanned_df = materialize_to_parquet(
        documents_df.select("doc_id", text_or_empty()).select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            select_span_fields(detected_spans, "start", "rank", "end", "kind").alias(
                "found"
            ),
        )
    )
    matches_df = _extract_scoped_parts(scanned_df, parts)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind", "role"))
    )
    reported_df = (
        matches_df.filter("is_strong")
        .union(_find_linked_parts(matches_df, max_gap))
        .groupBy("row_id")
        .agg(
            select_span_fields(sorted_spans, "kind", "start", "end", "role").alias(
                "spans"
            )
        )
    )
    return (
        scanned_df.select("row_id", "doc_id")
        .join(reported_df, "row_id", "left")
        .select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )
