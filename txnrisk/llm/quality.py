"""Document quality rules with cutoffs certified to bound the false rejection rate.

Cutoffs are *proposed* on one split of the labelled documents and *tested* on the other, per
stratum (Angelopoulos et al., "Learn then Test", 2021). Implemented with DataFrame expressions only.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.functions.draws import DEFAULT_SEED, random_fraction
from txnrisk.llm.documents import document_id, row_key, clean_text, anti_join_by_key
from txnrisk.operators.joins import lookup_join

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule limits a ratio of two counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3
# Ratios, from which cutoffs are derived, are rounded up to multiples of 1 / _QUANTISATION_STEPS.
_QUANTISATION_STEPS = 200
_TERMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the fixed base rules and the statistical guarantee for the learned rules.

    With probability ``confidence``, simultaneously across all strata, the learned rules reject at
    most the fraction ``max_false_rejection`` of the good documents that pass the base rules. This
    assumes that the labelled documents are a random sample of their stratum.
    """

    stratum: str = "lang"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    proposal_share: float = 0.3
    false_rejection_cost: float = 3.0
    slacks: tuple[float, ...] = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0)
    seed: int = DEFAULT_SEED


def assess_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Compute quality metrics for each document, certify cutoffs on ``labels``, and apply them.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values and ids with
    conflicting labels are ignored. Returns ``doc_id``, the row's ``key``, its ``stratum``, the
    counts from ``text_counts``, ``base_failed``, ``failed_rules`` and ``kept``. Null is a separate
    stratum. If a stratum has too few labels to certify cutoffs, only the base rules apply. A ratio
    equal to its cutoff passes. Null or empty text has counts of 0 and fails. Each input row
    produces one output row. Other columns are ignored.
    """
    metrics = materialize(compute_quality_metrics(documents, settings))
    cutoffs = materialize(certify_cutoffs(metrics, labels, settings))
    return (
        lookup_join(metrics, cutoffs, "stratum", "left")
        .withColumn("failed_rules", _failed_rules(F.col("cutoffs")))
        .select(*metrics.columns, "failed_rules")
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Drop the documents rejected by ``assess_quality``, preserving all columns."""
    rejected = assess_quality(documents, labels, settings).where(~F.col("kept"))
    return anti_join_by_key(documents, row_key(settings.stratum), rejected)


def compute_quality_metrics(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each document's counts and base rule result. ``stratum`` is a non-null JSON string."""
    stratum = F.to_json(F.struct(settings.stratum)).alias("stratum")
    rows = spread(
        documents.select(document_id(), row_key(settings.stratum), stratum, "text")
    )
    n_words = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    return rows.select(
        "doc_id", "key", "stratum", F.inline(F.array(text_counts(clean_text())))
    ).withColumn("base_failed", (n_words < settings.min_words) | too_repetitive)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and
    ``n_capitals`` upper-case letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any trigram
    that occurs more than once.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        )
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return _evaluate_once(text, split_and_count)


def certify_cutoffs(
    metrics: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return the per-rule ``cutoffs`` and test statistics for each stratum that can be certified.

    Candidates are the proposed cutoffs scaled by each slack, so a larger slack never rejects more.
    Fixed-sequence testing, from the most lenient to the first failure, needs no multiple-testing
    correction within a stratum. The significance level is split equally across strata (Bonferroni).
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(document_id())
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where("lowest = highest")
        .select("doc_id", (F.col("lowest") == 1).alias("is_good"))
    )
    labelled = materialize(
        metrics.where(~F.col("base_failed")).join(valid_labels, "doc_id")
    )
    in_proposal_split = (
        random_fraction(settings.seed, "proposal", "doc_id") < settings.proposal_share
    )
    proposal = materialize(
        _propose_cutoffs(
            labelled.where(in_proposal_split), settings.false_rejection_cost
        )
    )

    cutoffs = F.transform_values("proposal", lambda _, cutoff: cutoff * F.col("slack"))
    rejection_counts = materialize(
        labelled.where(~in_proposal_split & F.col("is_good"))
        .withColumn("slack", F.explode(F.lit(list(settings.slacks))))
        .withColumn("proposal", proposal.scalar())
        .withColumn("cutoffs", cutoffs)
        .groupBy("stratum", "slack")
        .agg(
            F.count("*").alias("n_good"),
            F.count_if(F.size(_failed_rules(F.col("cutoffs"))) > 0).alias("n_rejected"),
        )
    )
    alpha = (1 - settings.confidence) / max(
        rejection_counts.select("stratum").distinct().count(), 1
    )
    p_value = binomial_cdf(
        F.col("n_rejected"), F.col("n_good"), settings.max_false_rejection
    )
    stratum_window = Window.partitionBy("stratum").orderBy(F.desc("slack"))
    return (
        rejection_counts.withColumn("p_value", p_value)
        .withColumn("worst_p_value", F.max("p_value").over(stratum_window))
        .where(F.col("worst_p_value") <= alpha)
        .groupBy("stratum")
        .agg(
            F.min(F.struct("slack", "n_good", "n_rejected", "p_value")).alias(
                "strictest"
            )
        )
        .withColumn("proposal", proposal.scalar())
        .select("stratum", "strictest.*", cutoffs.alias("cutoffs"))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``, summed in log space."""
    log_odds = F.log(F.lit(probability / (1 - probability)))

    def build_accumulator(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), log_total.alias("log_total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.log_term + F.log((trials - k + 1) / k) + log_odds
        log_diff = F.abs(log_term - acc.log_total)
        log_total = F.greatest(log_term, acc.log_total) + F.log1p(F.exp(-log_diff))
        return F.when(k == 0, acc).otherwise(build_accumulator(log_term, log_total))

    def add_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_end = F.least(chunk_start + _TERMS_PER_CHUNK - 1, successes)
        return F.aggregate(F.sequence(chunk_start, chunk_end), acc, add_term)

    log_p_zero = trials * F.log1p(F.lit(-probability))
    chunk_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_CHUNK))
    return F.exp(
        F.aggregate(
            chunk_starts, build_accumulator(log_p_zero, log_p_zero), add_chunk
        ).log_total
    )


def _propose_cutoffs(labelled: DataFrame, false_rejection_cost: float) -> DataFrame:
    """Return one row mapping each rule with a positive gain to the cutoff that maximises it.

    Each cutoff is the midpoint between the lowest rejected ratio and the highest accepted ratio.
    """
    rejection_gain = F.when(F.col("is_good"), -false_rejection_cost).otherwise(1.0)
    rule_window = Window.partitionBy("rule").orderBy(F.desc("share"))
    return (
        labelled.select("is_good", F.explode(_rule_ratios()).alias("rule", "share"))
        .groupBy("rule", "share")
        .agg(F.sum(rejection_gain).alias("worth"))
        .withColumn("gain", F.sum("worth").over(rule_window))
        .withColumn(
            "cutoff", (F.col("share") + F.lead("share", 1, 0).over(rule_window)) / 2
        )
        .where("gain > 0 AND share > 0")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff")).cutoff.alias("cutoff"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))))
    )


def _rule_ratios() -> Column:
    """Return a map from each rule to the document's ratio, rounded up to a quantisation step."""
    ratios = [
        F.ceil(
            F.col(numerator) * _QUANTISATION_STEPS / F.greatest(denominator, F.lit(1))
        )
        / _QUANTISATION_STEPS
        for numerator, denominator in RULES.values()
    ]
    return F.map_from_arrays(F.lit(list(RULES)), F.array(*ratios))


def _failed_rules(cutoffs: Column) -> Column:
    exceeded = F.map_filter(
        _rule_ratios(), lambda rule, ratio: ratio > F.try_element_at(cutoffs, rule)
    )
    return F.map_keys(exceeded)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_positions(index: Column) -> Column:
            return F.sequence(
                ngrams[index].start, ngrams[index].start + _WINDOW_WORDS - 1
            )

        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i].phrase == ngrams[i - 1].phrase
        )
        positions = F.transform(
            duplicate_indices,
            lambda i: F.concat(get_positions(i - 1), get_positions(i)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    count = _evaluate_once(
        F.sort_array(F.transform(starts, build_ngram)), count_covered_words
    )
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
