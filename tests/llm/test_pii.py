"""Tests for redacting PII and quasi-identifiers. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

from shopstrata.llm.pii import sanitise
from shopstrata.llm.queries import personal_data
from tests.llm.brute_force import PII_PATTERNS, find_pattern_spans
from tests.llm.odd_rows import EDGE_CASE_ROWS


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_non_term_spans(row) -> list[tuple]:
    return [span[:3] for span in row.spans if span.kind != "term"]


def test_pii_spans_match_reference_patterns(documents):
    fragments = [
        *(
            "a@b.c",
            "a@b.c_d@e.f",
            "@",
            "x",
            "😀",
            "é",
            " ",
            ".",
            "-",
            "+",
            "(",
            "1",
            "256",
            "0007",
        ),
        *(
            "1.2.3.4",
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-0199",
            "\n",
        ),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(400)]
    texts.append("+378282246310005")
    actual = collect_by_doc_id(sanitise(documents(texts)))
    assert [get_non_term_spans(actual[i]) for i in range(len(texts))] == [
        find_pattern_spans(text, PII_PATTERNS) for text in texts
    ]
    assert actual[len(texts) - 1].text == "[PHONE]"


def test_quasi_identifiers_are_generalised_if_safe_and_otherwise_removed(documents):
    clean_texts = [f"spring in the town number{i}" for i in range(60)]
    pii_texts = [
        f"\ufeff😀 Springvale Zyx {word} in the town: ann@example.org" for word in "abc"
    ]
    single_mention_text = "Quuxley in the town: bob@example.org"
    actual = collect_by_doc_id(
        sanitise(documents([*pii_texts, single_mention_text, *clean_texts]))
    )
    assert actual[0].text == "\ufeff😀 Spr*  a in the town: [EMAIL]"
    assert [span[:3] for span in actual[0].spans] == [
        ("term", 3, 13),
        ("term", 14, 17),
        ("email", 33, 48),
    ]
    assert actual[3].text == "Quuxley in the town: [EMAIL]"
    assert [(actual[i].text, actual[i].spans) for i in range(4, 64)] == [
        (t, []) for t in clean_texts
    ]


def test_quasi_identifiers_match_pointwise_mutual_information_formula(documents):
    rng = random.Random(2)
    texts = []
    for _ in range(300):
        people = rng.sample(range(12), rng.choice([0, 0, 0, 1, 2]))
        correlated_terms = [f"hint{person}v{rng.randrange(3)}" for person in people]
        noise_terms = [
            f"hint{rng.randrange(40)}v{rng.randrange(3)}",
            f"common{rng.randrange(4)}",
        ]
        texts.append(
            " ".join(
                [
                    *correlated_terms,
                    *noise_terms,
                    *(f"p{person}@x.org" for person in people),
                ]
            )
        )

    def find_doc_ids(token: str) -> set[int]:
        return {doc_id for doc_id, text in enumerate(texts) if token in text.split()}

    def is_quasi_identifier(term: str, entity: str) -> bool:
        shared_doc_ids = find_doc_ids(term) & find_doc_ids(entity)
        information_content = math.log(len(texts) / len(find_doc_ids(entity)))
        pmi = information_content + math.log(
            len(shared_doc_ids) / len(find_doc_ids(term))
        )
        return (
            len({texts[doc_id] for doc_id in shared_doc_ids}) >= 2
            and pmi >= 0.85 * information_content
        )

    expected = {
        (doc_id, *term.span())
        for doc_id, text in enumerate(texts)
        for term in re.finditer(r"(hint|common)\w+", text)
        if any(
            is_quasi_identifier(term[0], entity)
            for entity in re.findall(r"\S+@\S+", text)
        )
    }
    rows = sanitise(documents(texts), threshold=0.85).collect()
    actual = {
        (row.doc_id, s.start, s.end)
        for row in rows
        for s in row.spans
        if s.kind == "term"
    }
    assert actual == expected and len(expected) > 20


def test_redacts_terms_up_to_max_document_frequency(documents):
    # With an entity in 2 of 100 texts, PMI exceeds half its information content if the term is in at most 14.
    pii_texts = [f"rarer commoner {word} ann@example.org" for word in "ab"]
    clean_texts = ["rarer commoner"] * 12 + ["commoner"] + ["nothing"] * 85
    actual = collect_by_doc_id(
        sanitise(documents([*pii_texts, *clean_texts]), threshold=0.5)
    )
    assert [actual[i].text for i in range(3)] == [
        " commoner a [EMAIL]",
        " commoner b [EMAIL]",
        "rarer commoner",
    ]


def test_scales_to_long_character_runs_and_many_spans(documents):
    pathological_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".5",
        "a@b" + ".c" * 100_000,
    ]
    actual = collect_by_doc_id(
        sanitise(documents([*pathological_texts, "é a@b.c " * 30_000]))
    )
    assert [len(actual[i].spans) for i in range(4)] == [0, 0, 1, 30_000]
    assert actual[3].text == "é [EMAIL] " * 30_000


def test_returns_one_row_per_edge_case_row(odd_documents, no_documents):
    actual = sanitise(odd_documents).select("doc_id", "text").collect()
    expected = [
        (doc_id, (text or "").replace("ann@example.org", "[EMAIL]"))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert sanitise(no_documents).count() == 0


def test_query_hashes_base_spans_without_python_udfs(
    spark, sample_tables, sample_texts
):
    result_df = personal_data(spark, sample_tables)
    rows = collect_by_doc_id(result_df)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = find_pattern_spans(text, PII_PATTERNS)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert rows[doc_id].n_card == sum(kind == "card" for kind, _, _ in spans)
