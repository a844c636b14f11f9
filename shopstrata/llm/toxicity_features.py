"""Vectorized extraction of dense features for toxicity classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.batches import WordBatch, distinct_per_text

# Common insults in English, German, French and Spanish. This list needs no labeled data.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fool freak fuck fucking garbage hate idiot idiots
    imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly useless worthless
    abschaum arschloch depp dummkopf trottel versager vollidiot
    abruti connard connasse crétin imbécile ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person words in the same languages.
SECOND_PERSON = """
    you your yours yourself you're you’re u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes eres vosotros
""".split()

# Digits and symbols substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Lexicons also store prefixes of these lengths, with a trailing "*", to match unseen inflections.
STEM_LENGTHS = (4, 5, 7)
STRONG_WEIGHT = 0.6

_SEPARATOR_CHARS = r"[*._-]"
_SEPARATED_LETTERS_PATTERN = rf"^(\pL{_SEPARATOR_CHARS}){{2,}}\pL$"
_OBFUSCATED_PATTERN = (
    rf"\pL[{''.join(LEETSPEAK_MAP)}*]+\pL|^\d\pL{{3}}|{_SEPARATED_LETTERS_PATTERN}"
)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with weights from 0 to 1. ``weights`` has one row per lexicon variant."""

    terms: pa.Array
    weights: np.ndarray


def _deobfuscate(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase and deobfuscate tokens (``1d10t``, ``s.c.u.m``), flagging the obfuscated ones."""
    lowercased = pc.utf8_lower(tokens)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    matches = pc.match_substring_regex(
        lowercased.filter(has_non_alpha), _OBFUSCATED_PATTERN
    )
    is_obfuscated = pc.replace_with_mask(has_non_alpha, has_non_alpha, matches)
    normalized = pc.replace_substring_regex(
        lowercased.filter(is_obfuscated), _SEPARATOR_CHARS, ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    return pc.replace_with_mask(lowercased, is_obfuscated, normalized), is_obfuscated


def _extract_stems(tokens: pa.Array) -> list[pa.Array]:
    """Return one array of stems per stem length, with nulls for tokens of at most that length."""
    lengths = pc.utf8_length(tokens)
    return [
        pc.if_else(
            pc.greater(lengths, length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(tokens, 0, length), "*", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]


def lexicon_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words and stems of each text, normalized as lexicon terms."""
    words = WordBatch.of(texts)
    normalized, _ = _deobfuscate(words.bare())
    terms = pa.concat_arrays(
        [normalized, *_extract_stems(normalized)]
    ).dictionary_encode()
    codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(normalized))
    )
    codes = codes[:, words.codes]
    text_indices = np.broadcast_to(words.rows, codes.shape)
    distinct_codes = distinct_per_text(
        text_indices[codes >= 0], codes[codes >= 0], len(texts)
    )
    return pa.ListArray.from_arrays(
        distinct_codes.offsets, terms.dictionary.take(distinct_codes.values)
    )


def _inverse_distance_to_marked(
    is_marked: np.ndarray, text_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return 1 / distance from each position to the nearest other marked word in its text, or 0."""
    marked_positions = np.flatnonzero(is_marked)
    proximity = np.zeros(len(positions))
    if len(marked_positions):
        left, right = (
            np.searchsorted(marked_positions, positions, side)
            for side in ("left", "right")
        )
        for neighbor in (
            marked_positions.take(left - 1, mode="clip"),
            marked_positions.take(right, mode="clip"),
        ):
            is_valid = (text_indices[neighbor] == text_indices[positions]) & (
                neighbor != positions
            )
            proximity = np.maximum(
                proximity, is_valid / np.maximum(abs(neighbor - positions), 1)
            )
    return proximity


def extract_dense_features(
    texts: pa.Array, variant_ids: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return feature arrays by name, with one value per text, using each text's lexicon variant."""
    words = WordBatch.of(texts)
    tokens = words.bare()
    normalized, is_obfuscated = _deobfuscate(tokens)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    word_variant_ids = variant_ids.to_numpy()[words.rows]
    weights = np.pad(lexicon.weights, ((0, 0), (0, 1)))

    def lookup_weights(terms: pa.Array) -> np.ndarray:
        term_indices = words.spread(pc.index_in(terms, lexicon.terms).fill_null(-1))
        return weights[word_variant_ids, term_indices]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(values)
        return np.bincount(words.rows[positions], values[positions], len(texts))

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_per_text(values) / np.maximum(word_counts, 1)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(values)
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.rows[positions], values[positions])
        return maxima

    is_insult = words.spread(pc.is_in(normalized, pa.array(INSULTS)))
    is_second_person = words.spread(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    word_weight = lookup_weights(normalized)
    stem_weight = np.max(
        [lookup_weights(stems) for stems in _extract_stems(normalized)], axis=0
    )
    toxicity = np.max([word_weight, stem_weight, is_insult], axis=0)
    targeted_toxicity = toxicity.copy()
    toxic_positions = np.flatnonzero(toxicity)
    targeted_toxicity[toxic_positions] *= _inverse_distance_to_marked(
        is_second_person, words.rows, toxic_positions
    )
    punctuation_counts = pc.subtract(
        pc.utf8_length(words.spellings), pc.utf8_length(tokens)
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens), pc.greater(pc.utf8_length(tokens), 1)
    )
    return {
        "word_count": word_counts,
        "insult_density": mean_per_text(is_insult),
        "word_lexicon_density": mean_per_text(word_weight),
        "stem_lexicon_density": mean_per_text(stem_weight),
        "strong_density": mean_per_text(toxicity >= STRONG_WEIGHT),
        "strong_count": sum_per_text(toxicity >= STRONG_WEIGHT),
        "strongest_word": max_per_text(word_weight),
        "strongest_offence": max_per_text(toxicity),
        "second_person_rate": mean_per_text(is_second_person),
        "second_person_proximity": max_per_text(targeted_toxicity),
        "capitals_rate": mean_per_text(words.spread(is_all_caps)),
        "punctuation_rate": mean_per_text(words.spread(punctuation_counts)),
        "exclamation_rate": mean_per_text(
            words.spread(pc.count_substring(words.spellings, "!"))
        ),
        "obfuscation_rate": mean_per_text(words.spread(is_obfuscated)),
    }
