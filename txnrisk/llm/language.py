"""Compression-based language identification using one Zstandard dictionary per language."""

import re
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TrainingDataError
from txnrisk.frames import spread
from txnrisk.functions.draws import DEFAULT_SEED, random_int64
from txnrisk.llm.documents import Kernel, document_id, map_batches, clean_text
from txnrisk.llm.ragged import lengths_to_offsets
from txnrisk.llm.words import normalize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PREDICTION_SCHEMA = "closest string, score double, margin long"


def fit_dictionaries(
    examples: DataFrame,
    sample_texts: int = 500,
    excerpt_chars: int = 500,
    seed: int = DEFAULT_SEED,
) -> dict[str, bytes]:
    """Build one raw-content dictionary for each ``lang`` in ``examples``.

    Each language's texts are hashed into ``sample_texts`` buckets. The dictionary concatenates an
    excerpt of up to ``excerpt_chars`` characters from one text per bucket. Rows with a null language
    or no letters are ignored.
    """
    text = clean_text()
    text_hash = random_int64(seed, "dictionary", "text")
    start = (
        F.pmod(text_hash, F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))) + 1
    )
    entry = F.struct(text_hash, F.substring(text, start.cast("int"), excerpt_chars))
    bucket_samples = (
        examples.where(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
        .groupBy(
            F.col("lang").cast("string").alias("lang"),
            F.pmod(text_hash, F.lit(sample_texts)),
        )
        .agg(F.min(entry).alias("entry"))
    )
    samples = bucket_samples.groupBy("lang").agg(F.sort_array(F.collect_list("entry")))
    samples = samples.limit(MAX_LANGUAGES + 1).collect()
    if len(samples) > MAX_LANGUAGES:
        raise TrainingDataError(
            f"The examples name more than {MAX_LANGUAGES} languages"
        )
    return {
        lang: b"".join(_normalise_texts([excerpt for _, excerpt in entries]))
        for lang, entries in samples
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_score: float = 0.02,
    min_margin: int = 3,
    level: int = 5,
) -> DataFrame:
    """Predict each document's language from the dictionary that best compresses its full text.

    Returns ``doc_id``, the ``closest`` language, its ``margin`` in bytes over the runner-up, and
    ``score``, the margin divided by the runner-up's compressed size. With only one dictionary, the
    runner-up is compression without a dictionary. ``language`` equals ``closest``, or ``und`` if the
    score or margin is below its minimum. Ties are broken alphabetically. If the text is null or has
    no letters, or there are no dictionaries, both language columns are ``und`` and the score is 0.
    The output has one row per input row, and other columns are ignored.
    """
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = map_batches(
        lambda: _make_classifier(broadcast_dicts.value, level),
        _PREDICTION_SCHEMA,
        clean_text(),
    )
    scored = spread(documents.select(document_id(), "text")).withColumn(
        "verdict", prediction
    )
    is_confident = (F.col("score") >= min_score) & (F.col("margin") >= min_margin)
    return scored.select("doc_id", "verdict.*").withColumn(
        "language", F.when(is_confident, F.col("closest")).otherwise(UNDETERMINED)
    )


def _make_classifier(dictionaries: dict[str, bytes], level: int) -> Kernel:
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages] + [b""] * (
        2 - len(languages)
    )
    compressors = [
        zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT),
        )
        for content in contents
    ]
    return partial(_classify_batch, languages or [UNDETERMINED], compressors)


def _classify_batch(
    languages: list[str], compressors: list, texts: pa.Array
) -> pa.Array:
    contents = _normalise_texts(texts.to_pylist())
    sizes = np.array(
        [
            [len(compressor.compress(content)) for content in contents]
            for compressor in compressors
        ]
    )
    closest = sizes[: len(languages)].argmin(axis=0)
    columns = np.arange(len(contents))
    best_sizes = sizes[closest, columns]
    sizes[closest, columns] = np.iinfo(sizes.dtype).max
    runner_up_sizes = sizes.min(axis=0)

    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    margins = np.maximum(runner_up_sizes - best_sizes, 0) * has_letter
    labels = np.where(has_letter, np.array(languages, object)[closest], UNDETERMINED)
    columns = [pa.array(labels, pa.string()), margins / runner_up_sizes, margins]
    return pa.StructArray.from_arrays(columns, ["closest", "score", "margin"])


def _normalise_texts(texts: list[str]) -> list[bytes]:
    """Reduce each text to lowercase words, since case and symbols carry no language signal."""
    normalised = normalize_text("".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts]).tolist()
    return [
        re.sub(b"  +", b" ", f" {normalised[start:end]} ".encode())
        for start, end in zip(offsets, offsets[1:])
    ]
