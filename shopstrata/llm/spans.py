"""Finding and rewriting stretches of text with built-in functions only.

A span is a struct with ``start`` and ``end`` in code points, from 0 and with the end excluded.
Work grows about linearly with a text, however many spans it holds.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost, non-overlapping matches of a Java ``pattern`` that it ``accepts``.

    ``clue`` is a cheaper pattern that every match brings with it. Other texts aren't searched.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of some non-negative numbers combined with all before it, by strides that double."""

    def widen(partial: Column, stride: Column) -> Column:
        return F.transform(
            partial,
            lambda value, i: combine(F.zeroifnull(F.get(partial, i - stride)), value),
        )

    def scan(numbers: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)))
        return F.aggregate(
            F.transform(steps, lambda k: F.pow(2, k).cast("int")), numbers, widen
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Every match of a pattern that can't match nothing, as ``start``, ``end`` and ``value``."""

    def span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(found: Column) -> Column:
        gaps = F.split(F.when(F.size(found) > 0, text).otherwise(""), pattern)
        steps = F.zip_with(
            F.slice(gaps, 1, F.size(found)),
            found,
            lambda gap, hit: F.length(gap) + F.length(hit),
        )
        return F.zip_with(found, _prefix_scan(steps, operator.add), span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Spans with ``kind`` and ``value``, ordered by start and then by their detector's ``rank``."""

    def spans_of(rank: int, detector: Detector) -> Column:
        searched = (
            F.when(text.rlike(detector.clue), text).otherwise("")
            if detector.clue
            else text
        )
        matches = find_match_spans(searched, detector.pattern)
        return F.transform(
            F.filter(matches, lambda match: detector.accepts(match["value"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(detector.kind).alias("kind"),
                match["value"].alias("value"),
            ),
        )

    return F.sort_array(
        F.concat(*(spans_of(*ranked) for ranked in enumerate(detectors)))
    )


def select_span_fields(spans: Column, *names: str) -> Column:
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in names))
    )


def with_previous_max_end(spans: Column) -> Column:
    """Add ``covered`` to spans that are ordered by start: how far the spans before each reach."""

    def add(bound: Column) -> Column:
        reach = F.slice(
            F.array_prepend(_prefix_scan(bound["end"], F.greatest), 0), 1, F.size(bound)
        )
        return F.zip_with(
            bound, reach, lambda span, end: span.withField("covered", end)
        )

    return let(spans, add)


def rewrite(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with its spans, which are ordered by start and may overlap, replaced."""

    def assemble(wide: Column) -> Column:
        # Four bytes per code point make cutting independent of the distance from the start. The
        # byte order mark keeps the decoder from swallowing one that belongs to the text.
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), piece), "UTF-32")

        pieces = F.transform(
            F.filter(
                with_previous_max_end(spans), lambda span: span["end"] > span["covered"]
            ),
            lambda span: F.concat(
                between(span["covered"], span["start"]), replacement(span)
            ),
        )
        tail = between(F.zeroifnull(F.array_max(spans["end"])), F.length(text))
        return F.concat(F.array_join(pieces, ""), tail)

    return let(F.encode(text, "UTF-32"), assemble)
