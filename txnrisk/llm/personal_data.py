"""PII sanitisation: redact direct identifiers and the terms that disclose them.

Each identifier's value is a protected entity ``c`` with information content ``-log p(c)``. The
disclosure risk of a term ``t`` is the pointwise mutual information ``log p(c, t) / (p(c) p(t))``.
Probabilities are relative document frequencies (Sánchez and Batet, "C-sanitized", 2016).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.llm import ragged
from txnrisk.llm.documents import (
    document_id,
    flat_map_batches,
    to_keyed_rows,
    map_batches,
    row_key,
    clean_text,
)
from txnrisk.llm.identifiers import Span, canonical_entity, find_identifiers
from txnrisk.llm.words import Words, count_pairs
from txnrisk.operators.joins import lookup_join

TERM = "term"

_REDACTION_PLACEHOLDER = "[REMOVED]"
_CONTENTS_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "text_hash": pa.int64(),
        "entities": pa.list_(pa.string()),
        "terms": pa.list_(pa.string()),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_OUTCOME_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, rewritten string"
)


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds for flagging a term as disclosing an entity.

    A term is flagged if it discloses at least the fraction ``max_disclosure`` of the entity's
    information content and co-occurs with it, anywhere in a document, in at least ``min_texts``
    distinct texts. A minimum of 1 catches a rare surname in a single letter; higher values avoid
    flagging rare words that co-occur by chance. A flagged term is generalised to its first
    ``stem_chars`` characters.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3


def find_personal_data(
    documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` of personal data and the ``sanitised`` text.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points, and are sorted by
    start. They cover direct identifiers and, with kind ``term``, every occurrence of a term that
    discloses an identifier in the same document, regardless of the distance between them.

    An identifier is replaced by its kind, e.g. ``[EMAIL]``. A term is truncated to its stem, e.g.
    ``spr*``, or fully redacted if the stem also reaches the disclosure threshold. Documents without
    identifiers are unchanged, and null text stays null. Each input row counts as a document and
    produces one output row. Other columns are ignored.
    """
    outcomes = _with_outcome(documents.select(document_id(), "text"), settings)
    return outcomes.select(
        "row.doc_id", "outcome.spans", _sanitised_text().alias("sanitised")
    )


def sanitise(
    documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Sanitise ``text`` as in ``find_personal_data``, preserving all rows and other columns."""
    outcomes = _with_outcome(documents, settings)
    return outcomes.select(
        F.col("row").withField("text", _sanitised_text()).alias("row")
    ).select("row.*")


def _sanitised_text() -> Column:
    return F.coalesce("outcome.rewritten", "row.text")


def _with_outcome(documents: DataFrame, settings: DisclosureSettings) -> DataFrame:
    edits = materialize(_term_replacements(documents, settings))
    edit = F.struct("term", "stand_in")
    edits_by_document = edits.groupBy("key").agg(F.collect_list(edit).alias("edits"))
    # Broadcast size depends on the edits, not the document count, so estimate it in 32-byte rows.
    estimated_rows = edits.agg(F.sum(F.octet_length("term") / 32 + 2)).first()[0] or 0
    rows = spread(to_keyed_rows(documents, row_key()))
    rows_with_edits = lookup_join(
        rows, edits_by_document, "key", "left", lookup_rows=int(estimated_rows)
    )
    arguments = F.struct(clean_text("row.text").alias("text"), "edits")
    return rows_with_edits.withColumn(
        "outcome", map_batches(lambda: _sanitise_batch, _OUTCOME_SCHEMA, arguments)
    )


def _term_replacements(documents: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Return each disclosing ``term`` and its replacement (``stand_in``) per document ``key``."""
    texts = spread(documents.select(row_key(), clean_text().alias("text")))
    n_documents = documents.count()
    cooccurrences = materialize(_cooccurrences(texts, n_documents, settings))
    pairs = _aggregate_frequent_groups(
        cooccurrences, ["pair", "n_entity", "n_term"], "n_both", settings
    )

    information_content = F.log(n_documents / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    is_disclosing = (pmi > 0) & (pmi >= settings.max_disclosure * information_content)
    risky_pairs = materialize(pairs.where(is_disclosing).select("pair"))
    risky_terms = materialize(
        lookup_join(cooccurrences, risky_pairs, "pair").select("key", "term").distinct()
    )

    is_stem = F.col("term").endswith("*")
    risky_stems = (
        risky_terms.where(is_stem)
        .toDF("key", "stem")
        .withColumn("is_risky", F.lit(True))
    )
    can_generalise = F.col("is_risky").isNull() & (
        F.length("term") > settings.stem_chars
    )
    return (
        risky_terms.where(~is_stem)
        .withColumn(
            "stem", F.concat(F.substring("term", 1, settings.stem_chars), F.lit("*"))
        )
        .join(risky_stems, ["key", "stem"], "left")
        .select(
            "key",
            "term",
            F.when(can_generalise, F.col("stem")).otherwise(_REDACTION_PLACEHOLDER),
        )
        .toDF("key", "term", "stand_in")
    )


def _cooccurrences(
    texts: DataFrame, n_documents: int, settings: DisclosureSettings
) -> DataFrame:
    """Return one row per document, entity and term that is rare enough to disclose the entity.

    Entities, terms and pairs are counted by their hashes.
    """
    contents = flat_map_batches(
        texts.withColumn("text_hash", F.xxhash64("text")),
        partial(_extract_entities_and_terms, settings),
        "key string, text_hash long, entities array<string>, terms array<string>",
    )
    entity_hashes = F.transform("entities", lambda entity: F.xxhash64(entity))
    contents = materialize(contents.withColumn("entities", entity_hashes))
    mentions = contents.select(
        "key", "text_hash", F.explode("entities").alias("entity")
    )
    entities = materialize(_candidate_entities(mentions, n_documents, settings))
    # Duplicate rows share a key and are counted on the term side of the join, so deduplicate here.
    document_entities = materialize(
        lookup_join(mentions.drop("text_hash"), entities, "entity").distinct()
    )

    document_terms = contents.select(
        "key", "text_hash", F.explode("terms").alias("term")
    )
    document_terms = document_terms.withColumn("term_id", F.xxhash64("term"))
    count_terms = partial(_term_counts, settings)
    batch_counts = flat_map_batches(
        texts.drop("key"), count_terms, "term string, n long"
    )
    frequencies = materialize(
        batch_counts.groupBy(F.xxhash64("term").alias("term_id"))
        .agg(F.sum("n").alias("n_term"))
        .where(F.col("n_term") <= (entities.agg(F.max("max_n_term")).first()[0] or 0))
        .join(document_terms.select("term_id").distinct(), "term_id")
    )
    return (
        lookup_join(
            lookup_join(document_terms, frequencies, "term_id"),
            document_entities,
            "key",
        )
        .where(F.col("n_term") <= F.col("max_n_term"))
        .withColumn("pair", F.xxhash64("entity", "term"))
        .select("key", "text_hash", "term", "pair", "n_entity", "n_term")
    )


def _candidate_entities(
    mentions: DataFrame, n_documents: int, settings: DisclosureSettings
) -> DataFrame:
    """Return the entities to score, with ``n_entity`` and the term frequency bound ``max_n_term``.

    A term co-occurs with an entity in at most ``n_entity`` documents, so terms above the bound
    cannot reach the threshold. Entities with identical document sets are disclosed by the same
    terms, so only one is kept. This avoids pairing every address in a list with every name.
    """
    document_set_hash = F.sum(F.xxhash64("key").cast("decimal(38, 0)")).alias("holders")
    max_term_fraction = F.pow(F.col("n_entity") / n_documents, settings.max_disclosure)
    return (
        _aggregate_frequent_groups(
            mentions, ["entity"], "n_entity", settings, document_set_hash
        )
        .groupBy("holders", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "n_entity",
            F.ceil(n_documents * max_term_fraction).alias("max_n_term"),
        )
    )


def _aggregate_frequent_groups(
    rows: DataFrame,
    keys: list[str],
    count_alias: str,
    settings: DisclosureSettings,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute row counts and ``extra_aggs`` for groups with ``min_texts`` or more unique texts."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.count("*").alias(count_alias),
            F.count_distinct("text_hash").alias("n_texts"),
            *extra_aggs,
        )
        .where(F.col("n_texts") >= settings.min_texts)
        .drop("n_texts")
    )


def _extract_entities_and_terms(
    settings: DisclosureSettings, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the distinct entities, terms and stems of each document that contains identifiers."""
    matches = [
        (row, spans)
        for row in batch.to_pylist()
        if (spans := find_identifiers(row["text"]))
    ]
    words = Words.of([_text_for_counting(row["text"], spans) for row, spans in matches])
    terms = words.vocabulary.to_pylist()
    stems = _stems(words.vocabulary, settings).to_pylist()
    contents = []
    for (row, spans), word_slice in zip(
        matches, map(slice, words.offsets, words.offsets[1:])
    ):
        entities = {canonical_entity(row["text"], span) for span in spans}
        codes = np.unique(words.codes[word_slice]).tolist()
        terms_and_stems = {
            vocabulary[code] for code in codes for vocabulary in (terms, stems)
        }
        contents.append(
            row | {"entities": sorted(entities), "terms": sorted(terms_and_stems)}
        )
    return pa.RecordBatch.from_pylist(contents, _CONTENTS_SCHEMA)


def _term_counts(settings: DisclosureSettings, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the document frequency of each term and stem within the batch."""
    words = Words.of(
        [
            _text_for_counting(text, find_identifiers(text))
            for text in batch["text"].to_pylist()
        ]
    )
    stems = _stems(words.vocabulary, settings).dictionary_encode()
    text_indices, term_codes, _ = count_pairs(words.text_numbers(), words.codes)
    _, stem_codes, _ = count_pairs(text_indices, stems.indices.to_numpy()[term_codes])
    return pa.record_batch(
        {
            "term": pa.concat_arrays([words.vocabulary, stems.dictionary]),
            "n": np.concatenate([np.bincount(term_codes), np.bincount(stem_codes)]),
        }
    )


def _text_for_counting(text: str, identifiers: list[Span]) -> str:
    """Append a masked copy of the text, so all counts include the words left after masking."""
    return f"{text} {_mask_identifiers(text, identifiers)}" if identifiers else text


def _stems(terms: pa.StringArray, settings: DisclosureSettings) -> pa.StringArray:
    prefixes = pc.utf8_slice_codeunits(terms, 0, settings.stem_chars)
    return pc.binary_join_element_wise(prefixes, "*", "")


def _sanitise_batch(rows: pa.StructArray) -> pa.StructArray:
    outcomes = [
        _sanitise_text(row["text"], row["edits"] or []) for row in rows.to_pylist()
    ]
    return pa.array(
        outcomes, pa.struct({"spans": pa.list_(_SPAN_TYPE), "rewritten": pa.string()})
    )


def _sanitise_text(text: str, edits: list[dict]) -> tuple[list[Span], str | None]:
    identifiers = find_identifiers(text)
    if not identifiers:
        return [], None
    replacements = _assign_placeholders(identifiers)
    if edits:
        replacement_by_term = {edit["term"]: edit["stand_in"] for edit in edits}
        words = Words.of([_mask_identifiers(text, identifiers)])
        terms = words.vocabulary.to_pylist()
        for code, start, length in zip(
            words.codes, words.starts.tolist(), words.lengths.tolist()
        ):
            if terms[code] in replacement_by_term:
                replacements.append(
                    (
                        Span(TERM, start, start + length),
                        replacement_by_term[terms[code]],
                    )
                )
        replacements.sort(key=lambda replacement: replacement[0].start)
    text = _apply_replacements(text, replacements)
    # Rescan: digits that failed validation while adjacent to another identifier may now match.
    while remaining_identifiers := find_identifiers(text):
        text = _apply_replacements(text, _assign_placeholders(remaining_identifiers))
    return [span for span, _ in replacements], text


def _assign_placeholders(identifiers: list[Span]) -> list[tuple[Span, str]]:
    return [(span, f"[{span.kind.upper()}]") for span in identifiers]


def _mask_identifiers(text: str, identifiers: list[Span]) -> str:
    """Replace identifiers with spaces so that the words inside them are not treated as terms."""
    _, starts, ends = zip(*identifiers)
    spans = zip(*ragged.merge_spans(np.array(starts), np.array(ends)))
    return _apply_replacements(
        text, [(Span("", start, end), " " * (end - start)) for start, end in spans]
    )


def _apply_replacements(text: str, replacements: list[tuple[Span, str]]) -> str:
    """Apply replacements already sorted by start. Overlapping spans use the first replacement."""
    parts, position = [], 0
    for span, replacement in replacements:
        if span.start >= position:
            parts += [text[position : span.start], replacement]
        position = max(position, span.end)
    return "".join(parts) + text[position:]
