"""Evaluate text quality rules into a failure bitmask, using only built-in Spark functions.

Text metrics are computed once. The results hold the metrics and one bit per failed rule, so applying a new
policy or running a rule ablation needs only bitwise operations and never rescans the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

REPEAT_WINDOW = 5

# Failure condition per rule. A rule's position is its bit index, so only append rules to keep stored results valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "stammering": "100 * n_echoes > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}


def build_rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true for rows that pass this policy."""
        warning_count = bit_count(failure_bits.bitwiseAND(self.warnings))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerated
        )

    def without(self, rule: str) -> FilterPolicy:
        """Return a copy of this policy with the given rule disabled."""
        return replace(
            self,
            fatal=self.fatal & ~build_rule_mask(rule),
            warnings=self.warnings & ~build_rule_mask(rule),
        )


BASE_POLICY = FilterPolicy(1, build_rule_mask("too_few_words", "repeated_passages"))
STANDARD_POLICY = FilterPolicy(
    2,
    fatal=BASE_POLICY.fatal | build_rule_mask("many_symbols", "shouting", "stammering"),
    warnings=build_rule_mask(
        "few_letters",
        "odd_word_length",
        "repeated_lines",
        "unfinished_lines",
        "too_many_words",
    ),
)
STRICT_POLICY = FilterPolicy(3, build_rule_mask(*RULES))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add text metric columns and ``failure_bits`` without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. For null or empty text, every metric is 0
    and only ``too_few_words`` fails. A text of ``n`` words takes ``O(n log n)`` time.
    """
    # The generator stops Spark from duplicating the metric expressions into each rule or a downstream filter.
    metrics_df = docs.select(
        struct("*").alias("document"), inline(array(_compute_text_metrics()))
    )
    failure_bits_sql = " | ".join(
        f"if({condition}, {build_rule_mask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    record = col("document")
    for name in metrics_df.columns[1:]:
        record = record.withField(name, col(name))
    return metrics_df.select(
        record.withField("failure_bits", expr(failure_bits_sql)).alias("entry")
    ).select("entry.*")


def apply_policy(
    rule_results_df: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the rule results."""
    return rule_results_df.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablations(
    rule_results_df: DataFrame, policies: Iterable[FilterPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents kept, failing the rule, and recovered by disabling it.

    ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks, or null
    if no document fails. Empty input returns no rows.
    """
    failure_bits = col("failure_bits")
    mask_counts_df = rule_results_df.groupBy(failure_bits).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failure_bits.bitwiseAND(build_rule_mask(rule)) != 0).alias("fails"),
            policy.keeps(failure_bits).alias("kept"),
            (
                policy.without(rule).keeps(failure_bits) & ~policy.keeps(failure_bits)
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        mask_counts_df.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(kept, documents, 0)) AS kept_documents"),
            expr("sum(if(fails, documents, 0)) AS failing_documents"),
            expr("sum(if(regained, documents, 0)) AS regained_documents"),
            expr("sum(if(regained, words, 0)) AS regained_words"),
            expr("bit_and(failure_bits) FILTER (WHERE fails) AS always_with"),
            expr("bit_or(failure_bits) FILTER (WHERE fails) AS ever_with"),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per element of an enclosing lambda."""
    return transform(array(value), body)[0]


def _compute_text_metrics() -> Column:
    text = coalesce(col("text"), lit(""))

    def build_metrics_struct(words: Column, lines: Column) -> Column:
        def count_chars(exclude: str) -> Column:
            return length(regexp_replace(text, exclude, ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(exclude="[^#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                _let(_build_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
            "n_letters": count_chars(exclude=r"\P{L}+"),
            "n_capitals": count_chars(exclude=r"\P{Lu}+"),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return _let(
        all_words,
        lambda words: _let(
            non_blank_lines, lambda lines: build_metrics_struct(words, lines)
        ),
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r\"')")), lit(1)).isin(*".!?。")


def _build_word_ngrams(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows,
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        _let(_let(sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
