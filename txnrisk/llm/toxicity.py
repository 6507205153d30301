"""Toxicity scoring using ordinal regression on word and word stem features."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.functions.draws import DEFAULT_SEED, random_int64
from txnrisk.llm import ragged
from txnrisk.llm.documents import document_id, flat_map_batches, map_batches, clean_text
from txnrisk.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from txnrisk.llm.words import Words, count_pairs, hash_terms
from txnrisk.operators.joins import lookup_join

_STEM_CHARS = 5
# Smoothing added to a text's length, to limit the weight of a single word in a very short text.
_PRIOR_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model and the term hash corresponding to each of its weights."""

    terms: np.ndarray
    regression: OrdinalModel


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 500,
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model to the numeric grades in ``labels[grade_col]``, where higher is more toxic.

    At most ``max_examples`` labelled documents are sampled by id hash. Spark counts all their
    terms and selects the ``max_terms`` most strongly associated with high grades, so these two
    limits bound the solver's matrix. Missing grades are ignored, and an id with several uses the
    highest. With one distinct grade the model always predicts it; with none, it predicts 0.
    """
    grade = F.col(grade_col).cast("double")
    sampled_grades = (
        labels.where(F.abs(grade) < float("inf"))
        .groupBy(document_id())
        .agg(F.max(grade).alias("grade"))
        .join(documents.select(document_id()), "doc_id", "left_semi")
        .orderBy(random_int64(seed, "toxicity", "doc_id"))
        .limit(max_examples)
    )
    texts = documents.select(document_id(), clean_text().alias("text"))
    examples = materialize(
        lookup_join(texts, sampled_grades, "doc_id", lookup_rows=max_examples)
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    terms = _select_top_terms(examples, max_terms)
    vector_schema = "columns array<int>, values array<float>"
    vector = map_batches(
        lambda: partial(_to_sparse_vectors, terms), vector_schema, F.col("text")
    )
    vectors = examples.select("doc_id", "grade", vector.alias("vector"))
    table = vectors.select("doc_id", "grade", "vector.*").toArrow().sort_by("doc_id")
    if not len(table):
        return ToxicityModel(terms, OrdinalModel(np.zeros(1), np.empty(0), np.empty(0)))

    offsets, columns = ragged.flatten_lists(table["columns"].combine_chunks())
    _, values = ragged.flatten_lists(table["values"].combine_chunks())
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    matrix = SparseRows(rows, columns, values, (len(table), len(terms)))
    return ToxicityModel(terms, fit_ordinal(matrix, table["grade"].to_numpy(), penalty))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``expected_severity`` and ``toxic_probability``.

    ``toxic_probability`` is the probability of any grade above the lowest. A text with no known
    terms, such as a null or empty one, is scored by the thresholds alone. Term counts are
    normalised by length, so length alone does not make a text toxic. Each input row produces one
    output row, and other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        exceedance = model.regression.exceedance(
            _build_term_features(model.terms, texts)
        )
        columns = [
            model.regression.expected_grade(exceedance),
            exceedance.max(axis=1, initial=0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_severity", "toxic_probability"]
        )

    scores_schema = "expected_severity double, toxic_probability double"
    scores = map_batches(lambda: score_batch, scores_schema, clean_text())
    scored = spread(documents.select(document_id(), "text")).withColumn(
        "scores", scores
    )
    return scored.select("doc_id", "scores.*")


def _select_top_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms whose mean grade is the most standard errors above the overall mean."""
    mean_grade = examples.agg(F.avg("grade")).first()[0] or 0.0
    stats_schema = "term long, n_texts long, grade_sum double"
    term_score = (F.sum("grade_sum") - mean_grade * F.sum("n_texts")) / F.sqrt(
        F.sum("n_texts")
    )
    top_terms = (
        flat_map_batches(
            examples.select("text", "grade"), _aggregate_term_stats, stats_schema
        )
        .groupBy("term")
        .agg(term_score.alias("excess"), F.sum("n_texts").alias("n_texts"))
        .where("excess > 0 AND n_texts > 1")
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _aggregate_term_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"].to_pylist())
    terms, term_codes = np.unique(_term_hashes(words), return_inverse=True)
    text_idx, word_codes, _ = count_pairs(words.text_numbers(), words.codes)
    text_idx, term_codes, _ = count_pairs(
        text_idx, term_codes.reshape(2, -1)[:, word_codes]
    )
    return pa.record_batch(
        {
            "term": terms,
            "n_texts": np.bincount(term_codes),
            "grade_sum": np.bincount(
                term_codes, batch["grade"].to_numpy()[text_idx]
            ).astype(float),
        }
    )


def _term_hashes(words: Words) -> np.ndarray:
    """Return a two-row array with the hash of each distinct word and the hash of its stem."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_CHARS
    ).dictionary_encode()
    stem_hashes = ~hash_terms(stems.dictionary)[stems.indices.to_numpy()]
    return np.stack([hash_terms(words.vocabulary), stem_hashes]).view(np.int64)


def _build_term_features(terms: np.ndarray, texts: pa.Array) -> SparseRows:
    """Build a document-term matrix holding the square root of each frequency per 100 words."""
    words = Words.of(texts.to_pylist())
    term_idx = (
        pc.index_in(_term_hashes(words).ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
    )
    columns = term_idx.reshape(2, -1)[:, words.codes]
    term_types, positions = np.nonzero(columns >= 0)
    rows, columns, counts = count_pairs(
        words.text_numbers()[positions], columns[term_types, positions]
    )
    frequencies = 100 * counts / (np.diff(words.offsets)[rows] + _PRIOR_WORDS)
    return SparseRows(rows, columns, np.sqrt(frequencies), (len(texts), len(terms)))


def _to_sparse_vectors(terms: np.ndarray, texts: pa.Array) -> pa.StructArray:
    matrix = _build_term_features(terms, texts)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    flat_arrays = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    list_arrays = [ragged.to_list_array(offsets, values) for values in flat_arrays]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])
