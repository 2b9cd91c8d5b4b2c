"""Test quality metrics against a Python reference, and policies and ablations on handcrafted documents."""

from collections import Counter
from random import Random

from pricefall.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_rule_mask,
    evaluate_rules,
)
from pricefall.sources.scratch import materialize
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

# Maps each synthetic text to the rules it fails.
EXAMPLES = {
    generate_text(1, 80): (),
    "Too short.": ("too_few_words",),
    f"{generate_text(2, 20)} {generate_text(2, 20)}": ("repeated_passages",),
    generate_text(3, 40).replace(" ", " | "): ("many_symbols",),
    generate_text(4, 40).upper(): ("shouting",),
    " ".join(f"{word} {word}" for word in generate_text(5, 20).split()): (
        "stammering",
    ),
    generate_text(6, 40).replace(".", ""): ("unfinished_lines",),
    " ".join(map(str, range(100, 130))): ("few_letters", "unfinished_lines"),
    "Menu.\n" * 2
    + "Home.\nMenu.\nHome.\n"
    + generate_text(7, 30).replace("\n", " "): ("repeated_lines",),
    " ".join("abcdefghijklmnop") + ".": ("odd_word_length",),
    generate_text(8, 100_001): ("too_many_words",),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(6)
    fragments = ["a", "b", "A", "<#>", "👓", " ", " ", " ", "\n", "\r\n", "\x0b"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(100, 400)
    ]
    rows += [(n, " ".join(rng.choices("ab", k=n % 25))) for n in range(400, 600)]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_results_df = evaluate_rules(documents(spark, rows))
    assert collect_multiset(rule_results_df, "doc_id", *metric_columns) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_stored_rule_results_support_all_policies_and_ablations_without_text(spark):
    rule_results_df = materialize(
        evaluate_rules(
            documents(spark, list(enumerate(EXAMPLES)), clashing=False)
        ).drop("text")
    )
    assert dict(
        collect_multiset(rule_results_df, "doc_id", "failure_bits").keys()
    ) == dict(enumerate(build_rule_mask(*r) for r in EXAMPLES.values()))

    def get_kept_ids(policy):
        return {
            row.doc_id
            for row in apply_policy(rule_results_df, policy).where("kept").collect()
        }

    assert (
        get_kept_ids(BASE_POLICY),
        get_kept_ids(STANDARD_POLICY),
        get_kept_ids(STRICT_POLICY),
    ) == ({0, *range(3, 11)}, {0, 6, 8, 9, 10}, {0})
    ablations = {
        (row.policy_version, row.rule): row
        for row in compute_rule_ablations(rule_results_df).collect()
    }
    assert len(ablations) == len(POLICIES) * len(RULES)
    for rule in RULES:
        row = ablations[STANDARD_POLICY.version, rule]
        assert (row.kept_documents, row.regained_documents) == (
            5,
            len(get_kept_ids(STANDARD_POLICY.without(rule))) - 5,
        )
    assert ablations[STRICT_POLICY.version, "unfinished_lines"][3:] == (
        2,
        1,
        40,
        build_rule_mask("unfinished_lines"),
        build_rule_mask("unfinished_lines", "few_letters"),
    )


def test_filtering_on_policy_result_does_not_recompute_metrics(spark):
    filtered_df = apply_policy(evaluate_rules(documents(spark, [(1, "text")]))).where(
        "kept"
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("array_remove(")
        == 1
    )
