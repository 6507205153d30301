"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    read_table_rows,
    create_documents_df,
)
from txnrisk.llm import queries
from txnrisk.llm.identifiers import find_identifiers
from txnrisk.llm.personal_data import DisclosureSettings, find_personal_data, sanitise

CARD_NUMBER = "4111111111111111"
FILLER_TEXT = " ".join(["please write to us"] * 50)
FUZZ_FRAGMENTS = [
    *"@.. -+(a_é٣",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2.",
    "5550100",
    CARD_NUMBER,
]
IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_identifiers(text):
    spans = []
    for kind, pattern in IDENTIFIER_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def reference_spans(texts):
    """Yield (identifier spans, all spans) per text, computed in pure Python with default settings."""
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    parsed = []
    for text in texts:
        spans, masked_text, entities = reference_identifiers(text), text.lower(), set()
        for _, start, end in spans:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        words = list(re.finditer(r"[^\W_]+", masked_text)) if spans else []
        for kind, start, end in spans:
            value = text[start:end].lower()
            entity = (
                kind,
                re.sub(r"\D", "", value) if kind in ("card", "phone") else value,
            )
            entities.add(entity)
        terms = {*re.findall(r"[^\W_]+", text.lower()), *(word[0] for word in words)}
        pairs = {(entity, term) for entity in entities for term in terms}
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update(pairs)
        parsed.append((spans, words, pairs))
    for spans, words, pairs in parsed:
        disclosing_terms = {
            term
            for entity, term in pairs
            if math.log(
                len(texts)
                * pair_counts[entity, term]
                / entity_counts[entity]
                / term_counts[term]
            )
            >= 0.9 * math.log(len(texts) / entity_counts[entity])
        }
        term_spans = [
            ("term", *word.span()) for word in words if word[0] in disclosing_terms
        ]
        yield spans, sorted(spans + term_spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sanitise_in_filler_corpus(spark, texts, n_documents=1000):
    """Return ``texts`` sanitised in a corpus padded to ``n_documents`` with ``FILLER_TEXT``."""
    rows = list(enumerate(texts + [FILLER_TEXT] * (n_documents - len(texts))))
    result = [
        row.sanitised
        for row in sorted(
            find_personal_data(create_documents_df(spark, rows)).collect()
        )
    ]
    assert set(result[len(texts) :]) == {FILLER_TEXT}
    return result[: len(texts)]


def test_query_matches_python_reference(spark, medium_dir):
    doc_ids, texts = zip(*read_table_rows(medium_dir))
    expected = [
        (
            doc_id,
            *(
                sum(span[0] == kind for span in identifier_spans)
                for kind in IDENTIFIER_PATTERNS
            ),
            hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest(),
            format_spans(spans),
        )
        for doc_id, (identifier_spans, spans) in zip(doc_ids, reference_spans(texts))
    ]
    assert sum("term" in row[-1] for row in expected) > 10
    assert as_multiset(queries.pii_spans(spark, medium_dir)) == as_multiset(expected)


def test_generalises_or_redacts_disclosing_terms(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(n, f"please write to us in spring {n}") for n in range(10, 200)]
    rows += [
        (1, "write to Quimby in Springdale q@example.org Quimby"),
        (2, "Quimby Springdale Q@Example.org please oddity"),
    ]
    sanitised_df = sanitise(
        create_documents_df(spark, rows), DisclosureSettings(min_texts=2)
    )
    result = dict(sanitised_df.select("doc_id", "text").collect())
    assert result == dict(rows) | {
        1: "write to [REMOVED] in spr* [EMAIL] [REMOVED]",
        2: "[REMOVED] spr* [EMAIL] please oddity",
    }


def test_scores_terms_regardless_of_distance_from_identifier(spark):
    text = f"Quimby {FILLER_TEXT} q@example.org"
    assert sanitise_in_filler_corpus(spark, [text]) == [
        f"[REMOVED] {FILLER_TEXT} [EMAIL]"
    ]


def test_redacts_disclosing_term_in_every_document_with_its_entity(spark):
    texts = ["Quimby q@example.org"] * 8 + [
        f"Quimby {FILLER_TEXT} q@example.org",
        "Quimby",
    ]
    expected = ["[REMOVED] [EMAIL]"] * 8 + [
        f"[REMOVED] {FILLER_TEXT} [EMAIL]",
        "Quimby",
    ]
    assert sanitise_in_filler_corpus(spark, texts) == expected


def test_counts_both_nearby_and_distant_cooccurrences(spark):
    texts = ["Quimby q@example.org"] * 3 + [f"Quimby {FILLER_TEXT} q@example.org"] * 7
    expected = ["[REMOVED] [EMAIL]"] * 3 + [f"[REMOVED] {FILLER_TEXT} [EMAIL]"] * 7
    assert sanitise_in_filler_corpus(spark, texts) == expected


def test_name_inside_email_does_not_dilute_disclosure_score(spark):
    texts = ["Quimby quimby@example.org"] * 3 + ["quimby@example.org"] * 7
    assert (
        sanitise_in_filler_corpus(spark, texts)
        == ["[REMOVED] [EMAIL]"] * 3 + ["[EMAIL]"] * 7
    )


def test_scores_term_at_document_frequency_boundary(spark):
    # For an entity in 10 of 1,000 documents, the term's document frequency cutoff is between 15 and 16.
    term_only_texts = ["Quimby"] * 5 + ["Springdale"] * 6
    result = sanitise_in_filler_corpus(
        spark, ["Quimby Springdale q@example.org"] * 10 + term_only_texts
    )
    assert result == ["[REMOVED] Springdale [EMAIL]"] * 10 + term_only_texts


def test_redacts_all_names_in_long_address_list(spark):
    entries = " ".join(f"name{n} box{n}@example.org" for n in range(20_000))
    assert sanitise_in_filler_corpus(spark, [entries]) == [
        " ".join(["[REMOVED] [EMAIL]"] * 20_000)
    ]


def test_fully_redacts_overlapping_and_adjacent_identifiers(spark):
    rows = [(1, f"\U0001f600 {CARD_NUMBER}@10.0.0.1"), (2, f"192.0.2.7 {CARD_NUMBER}")]
    first, second = sorted(
        find_personal_data(create_documents_df(spark, rows)).collect()
    )
    assert first.spans == [("email", 2, 27), ("card", 2, 18), ("ip", 19, 27)]
    assert (first.sanitised, second.sanitised) == ("\U0001f600 [EMAIL]", "[IP] [CARD]")


def test_edge_case_rows_without_identifiers_are_unchanged(spark):
    pii_rows = [(None, "+1 (555) 555-0100"), (3, "a@b.example"), (3, "a@b.example")]
    documents_df = create_documents_df(spark, edge_case_rows() + pii_rows)
    sanitised_df = sanitise(documents_df)
    assert sanitised_df.dtypes == documents_df.dtypes
    redacted_rows = [(None, "[PHONE]"), (3, "[EMAIL]"), (3, "[EMAIL]")]
    assert as_multiset(sanitised_df.select("doc_id", "text")) == as_multiset(
        edge_case_rows() + redacted_rows
    )


def test_empty_input(no_documents):
    assert find_personal_data(no_documents).collect() == []


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_identifiers_match_reference_patterns(parts):
    assert find_identifiers("".join(parts)) == reference_identifiers("".join(parts))


def test_long_character_runs_avoid_quadratic_scanning():
    start_time = time.process_time()
    assert (
        find_identifiers(f"{'a' * 300_000}@ {'9' * 300_000}.1.1.1 +{'1 ' * 100_000}")
        == []
    )
    assert time.process_time() - start_time < 5
