"""Test PII redaction. All addresses, numbers and names here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from quotemill.llm.queries import personal_data
from quotemill.llm.sanitising import DisclosurePolicy, sanitise
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, read


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sanitised(spark, texts, **policy_kwargs):
    return (
        sanitise(documents(spark, texts), DisclosurePolicy(**policy_kwargs))
        .orderBy("doc_id")
        .collect()
    )


def test_identifier_spans_match_reference_detectors(spark):
    fragments = [
        *"@..  --+(_é😀\n﻿07a",
        *(
            "a@b.c",
            "1.2.3",
            ".255",
            ".256",
            "0001",
            "+49 30",
            "555-0100",
            "4111 1111 1111 1111",
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2500)]
    seen_kinds = set()
    for row in sanitised(spark, texts, min_contexts=10**6):
        spans = reference_spans(row.text)
        assert [tuple(span)[:3] for span in row.spans] == spans, row.text
        redacted_offsets = {i for _, start, end in spans for i in range(start, end)}
        remaining_text = "".join(
            c for i, c in enumerate(row.text) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.sanitised) == remaining_text
        seen_kinds |= {kind for kind, _, _ in spans}
    assert seen_kinds == set(REFERENCE_DETECTORS)


def test_terms_that_disclose_an_entity_are_generalised_or_redacted(spark):
    background_texts = [
        f"write to the market at noon {generate_text(seed, 9)}" for seed in range(200)
    ]
    texts = [
        "Write to Zyx at kim@example.org, Marlowe market. Yours, zyx",
        "the Marlowe office of ZYX: KIM@example.org at noon",
        "Once, lee@example.org",
        "Once, lee@example.org",
        *background_texts,
    ]
    rows = sanitised(spark, texts)
    assert [row.sanitised for row in rows] == [
        "Write to [REDACTED] at [EMAIL], ma* market. Yours, [REDACTED]",
        "the ma* office of [REDACTED]: [EMAIL] at noon",
        "Once, [EMAIL]",
        "Once, [EMAIL]",
        *background_texts,
    ]
    assert [span.kind for span in rows[1].spans] == ["email", "term", "term"]


def test_documents_without_entity_reduce_term_disclosure_and_are_unchanged(spark):
    # The entity has log2(64 / 2) = 5 bits of information; the term discloses log2(64 / 4) = 4.
    texts = ["zyx a 10.0.0.1", "zyx b 10.0.0.1", "zyx", "zyx", *["c"] * 60]
    strict_rows = sanitised(spark, texts, max_disclosure=0.8)
    assert [row.sanitised for row in strict_rows[1:3]] == ["[REDACTED] b [IP]", "zyx"]
    assert sanitised(spark, texts, max_disclosure=0.81)[1].sanitised == "zyx b [IP]"


def test_redacts_name_far_from_its_email_address(spark):
    body = generate_text(0, 100)
    texts = [f"Zyx {body} a kim@example.org", f"kim@example.org b 10.0.0.1 {body} Zyx"]
    rows = sanitised(spark, [*texts, *[body] * 60])
    assert [row.sanitised for row in rows] == [
        f"[REDACTED] {body} a [EMAIL]",
        f"[EMAIL] b [IP] {body} [REDACTED]",
        *[body] * 60,
    ]


def test_near_and_far_mentions_are_counted_and_redacted_consistently(spark):
    body = generate_text(0, 100)
    near_texts = [f"{body} {marker} Zyx kim@example.org" for marker in "abcd"]
    far_texts = [f"Zyx {body} {marker} kim@example.org" for marker in "efghij"]
    rows = sanitised(spark, [*near_texts, *far_texts, *[body] * 60])
    assert [row.sanitised for row in rows[:10]] == [
        text.replace("Zyx", "[REDACTED]").replace("kim@example.org", "[EMAIL]")
        for text in near_texts + far_texts
    ]


def test_counts_name_inside_email_address_and_ignores_single_occurrence_terms(spark):
    texts = ["Kim a kim@example.org", "b kim@example.org", "10.0.0.1 seldom 10.0.0.1"]
    rows = sanitised(spark, [*texts, *["c"] * 60])
    assert [row.sanitised for row in rows[:3]] == [
        "[REDACTED] a [EMAIL]",
        "b [EMAIL]",
        "[IP] seldom [IP]",
    ]
    assert [tuple(span)[:3] for span in rows[0].spans] == [
        ("email", 6, 21),
        ("term", 0, 3),
    ]


def test_generalisation_does_not_disclose_any_entity_in_document(spark):
    # "zyx" discloses only the email address, and "zy*" only the IP address.
    ip_texts = [f"zy{letter} 10.0.0.1" for letter in "abcdefghijkl"]
    texts = [
        "zyx kim@example.org a 10.0.0.1",
        "zyx kim@example.org b",
        *ip_texts,
        *["c"] * 200,
    ]
    rows = sanitised(spark, texts)
    assert [row.sanitised for row in rows[:2]] == [
        "[REDACTED] [EMAIL] a [IP]",
        "zy* [EMAIL] b",
    ]


def test_handles_long_character_runs_and_thousands_of_identifiers(spark):
    texts = ["1" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "é b@c.d " * 5000]
    rows = sanitised(spark, texts)
    assert [row.sanitised for row in rows] == [*texts[:3], "[REDACTED] [EMAIL] " * 5000]


def test_preserves_edge_case_rows_and_extra_columns(spark, odd_corpus_dir):
    docs = read(spark, odd_corpus_dir)
    rows = sanitise(docs).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert sorted(rows[0].asDict()) == sorted(docs.columns)
    for row in rows:
        assert row.sanitised == (
            row.text and row.text.replace("kim@example.org", "[EMAIL]")
        )
        assert (row.doc, len(row.spans)) == ("extra", row.doc_id == 7)


def test_personal_data_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )
