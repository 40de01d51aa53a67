"""Quality rules with adaptive thresholds per language and source, using only built-in DataFrame functions.

Baselines vary: German has long words, and programming forums contain many symbols. Each signal is therefore summarized
per language and source in a KLL quantile sketch, and a document fails only if it falls far outside its group's
interquartile range (IQR). Unlike a percentile cutoff, this removes nothing from a clean group. The sketches are
mergeable, so small groups fall back to language-level or corpus-level thresholds without another pass over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termwise.llm.frames import broadcast_if_small, stored, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_SKETCH_SIZE = 800


@dataclass(frozen=True)
class QualityRule:
    """Outlier rule that flags high values of ``signal``, and also low values if ``two_sided`` is true.

    ``signal`` is a SQL expression over :data:`COUNT_COLUMNS`. ``least_spread`` is a lower bound on the IQR. Most
    documents have no symbols or duplicate lines, so without this bound a single occurrence would be an outlier.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.04),
    QualityRule("capitals", "n_capitals / word_chars", 0.06),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.06),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns, ``failed_rules`` and a ``kept`` flag for each input row.

    A rule fails when its signal is more than ``fence`` times the IQR outside the quartiles. A group needs at least
    ``min_group`` documents that pass the base rules to get its own thresholds. Quartiles are exact for up to 800
    documents; beyond that they have a rank error of about 0.4% and can vary between runs.

    Null text is treated as empty and fails the base rules. Texts are never truncated. A null language or source forms
    a separate group, and ``doc_id`` is only passed through. Duplicate rows are all counted and get the same result.
    Values equal to a threshold pass. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    metrics_df = stored(compute_text_metrics(docs))
    thresholds_df = broadcast_if_small(
        adaptive_thresholds(metrics_df, rules, fence, min_group).select(
            _group_key(), "limits"
        )
    )
    violations = (
        when(
            ~expr(rule.signal).between(
                col("limits")[i]["low"], col("limits")[i]["high"]
            ),
            rule.name,
        )
        for i, rule in enumerate(rules)
    )
    failed_rules = when(col("base_failed"), array(lit("base"))).otherwise(
        array_compact(array(*violations))
    )
    joined_df = metrics_df.select("*", _group_key()).join(
        thresholds_df, "group", "left"
    )
    return joined_df.select(
        *metrics_df.columns,
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with the columns of ``docs``."""
    key_columns = ("doc_id", "lang", "source")
    failed_df = assess_quality(docs, rules, fence, min_group).filter("NOT kept")
    failed_keys_df = broadcast_if_small(
        failed_df.select(struct(*key_columns, "text_hash").alias("identity"))
    )
    join_key = struct(*key_columns, xxhash64(text_or_empty()).alias("text_hash"))
    return docs.join(
        failed_keys_df, join_key == failed_keys_df["identity"], "left_anti"
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``text_hash``, :data:`COUNT_COLUMNS` and ``base_failed`` for each row.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one. A word counts as
    repeated if it is part of a 5-gram that occurs more than once. The base rules reject texts that are too short or
    too repetitive to assess.
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        words.alias("words"),
        lines.alias("lines"),
    )
    metrics_df = tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        xxhash64("text").alias("text_hash"),
        size("words").cast("long").alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(col("words")).cast("long").alias("n_repeat_words"),
        size("lines").cast("long").alias("n_lines"),
        regexp_count("text", lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics_df.withColumn("base_failed", expr(base_failed))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Used directly in a lambda, it is recomputed for each element."""
    return transform(array(value), lambda x: func(x))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Duplicates are found by sorting the n-grams. Most texts skip the sort because all their n-gram hashes are distinct.
    """
    num_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts, lambda start, i: start - get(sorted_starts, i - 1)
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = _evaluate_once(
        _evaluate_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(exact_count)
    )


def adaptive_thresholds(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Compute each rule's low and high ``limits`` per ``lang`` and ``source``.

    ``basis`` records the level at which the thresholds were computed: group, language or corpus.
    """
    sketches = (
        kll_sketch_agg_double(expr(rule.signal).cast("double"), _SKETCH_SIZE)
        for rule in rules
    )
    group_stats_df = stored(
        metrics_df.filter("NOT base_failed")
        .groupBy("lang", "source")
        .agg(
            count("*").alias("documents"),
            *(sketch.alias(rule.name) for sketch, rule in zip(sketches, rules)),
        )
    )
    merged_sketches = [
        kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name) for rule in rules
    ]
    lang_stats_df = stored(
        group_stats_df.groupBy("lang").agg(
            F.sum("documents").alias("documents"), *merged_sketches
        )
    )
    corpus_stats_df = lang_stats_df.agg(
        F.sum("documents").alias("documents"), *merged_sketches
    ).filter("documents > 0")

    def build_thresholds(basis: str) -> Column:
        limits = array(*(_rule_limits(rule, fence) for rule in rules))
        return struct(lit(basis).alias("basis"), limits.alias("limits"))

    has_enough_docs = col("documents") >= min_group
    lang_thresholds_df = lang_stats_df.filter(has_enough_docs).select(
        col("lang").alias("language"), build_thresholds("language").alias("inherited")
    )
    thresholds = coalesce(
        when(has_enough_docs, build_thresholds("group")),
        "inherited",
        corpus_stats_df.select(build_thresholds("corpus")).scalar(),
    )
    joined_df = group_stats_df.join(
        lang_thresholds_df, col("lang").eqNullSafe(col("language")), "left"
    )
    return joined_df.select("lang", "source", thresholds.alias("chosen")).select(
        "lang", "source", "chosen.*"
    )


def _rule_limits(rule: QualityRule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(rule.name, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(rule.least_spread))
    lower_bound = q1 - margin if rule.two_sided else lit(float("-inf"))
    return struct(lower_bound.alias("low"), (q3 + margin).alias("high"))


def _group_key() -> Column:
    """Combine language and source into a null-safe join key."""
    return struct("lang", "source").alias("group")
