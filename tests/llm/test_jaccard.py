"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricefall.llm import jaccard
from pricefall.llm.shingles import (
    ORDER_SEEDS,
    compute_intersection_sizes,
    select_prefix,
)
from tests.llm.support import (
    collect_multiset,
    by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(rows, width=5, percent=75):
    """Return each row's (ID, shingle count, component ID, link count) and each connected component's row indices."""
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    adjacency = [
        {j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    results, components = [], set()
    for i, (doc_id, _) in enumerate(rows):
        visited = {i}
        while frontier := set().union(*(adjacency[node] for node in visited)) - visited:
            visited |= frontier
        components.add(frozenset(visited))
        results.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min((rows[n][0] for n in visited), key=by_id),
                len(adjacency[i]),
            )
        )
    return results, components


def families():
    """Generate near duplicates, a transitive chain, boilerplate, templated texts and pairs at and just below the threshold."""
    rng, texts = Random(11), []
    for seed, length, copy_count in (
        (20, 120, 70),
        (21, 40, 20),
        (22, 12, 10),
        (23, 400, 5),
    ):
        for _ in range(copy_count):
            words = generate_text(seed, length).split()
            for _ in range(rng.randint(0, length // 30 + 1)):
                words[rng.randrange(len(words))] = rng.choice(["red", "GREEN", "green"])
            texts.append(" ".join(words[: rng.randint(length * 3 // 4, length)]))
    chain_words = generate_text(24, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 12)]
    texts += [
        f"{generate_text(30 + n, 1 + n % 9)} {generate_text(25, 25)}" for n in range(40)
    ]
    # Template variants that link directly, only through the bare template, or not at all.
    for seed, suffix_length, template_count in ((40, 2, 0), (41, 9, 1), (42, 9, 0)):
        variants = (
            generate_text(seed, 40) + "".join(f" {n}-{i}" for i in range(suffix_length))
            for n in (1, 2, 3, 3)
        )
        texts += [*variants, *[generate_text(seed, 40)] * template_count]
    for seed, prefix_length in ((26, 34), (27, 33)):
        texts += [
            " ".join(generate_text(seed, 44).split()[:length])
            for length in (44, prefix_length)
        ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


ROWS = make_edge_case_documents() + families()


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(5, 75, jaccard.BLOCK_SETS), (2, 50, 8)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, block_sets
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    expected, _ = brute_force_components(ROWS, width, percent)
    assert collect_multiset(
        jaccard.jaccard_join(documents(spark, ROWS), width, percent)
    ) == Counter(expected)


def test_components_need_only_a_subset_of_links_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    rows = [
        *ROWS,
        *(
            (20_000 + n, f"{n // 11} {generate_text(28, 60)} {n % 11}")
            for n in range(121)
        ),
    ]
    expected, _ = brute_force_components(rows)
    components_df = jaccard._assign_components(
        documents(spark, rows), 5, 75, every_link=False
    )
    assert collect_multiset(
        components_df, "source.doc_id", "n_shingles", "component_id"
    ) == Counter(row[:3] for row in expected)
    assert (
        components_df.selectExpr("sum(n_links)").first()[0]
        < sum(link_count for *_, link_count in expected) / 4
    )


def test_repeated_template_with_serial_numbers_skips_tile_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "link_tile", None)
    docs_df = documents(
        spark,
        [(n, f"{generate_text(29, 30)} {n}") for n in range(20_000)],
        clashing=False,
    )
    assert collect_multiset(
        jaccard.jaccard_join(docs_df), "component_id", "n_links"
    ) == {(0, 19_999): 20_000}


def test_reference_links_pair_at_threshold_but_not_below():
    assert [
        link_count for *_, link_count in brute_force_components(families()[-4:])[0]
    ] == [1, 1, 0, 0]


def test_drop_near_duplicates_keeps_one_row_per_component_unchanged(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(docs_df)
    expected_ids = (
        min((ROWS[i][0] for i in component), key=by_id)
        for component in brute_force_components(ROWS)[1]
    )
    assert Counter(row[0] for row in rows.elements()) == Counter(expected_ids)


SETS = st.sets(st.integers(-12, 12), min_size=1)


@given(SETS, SETS, st.sampled_from(ORDER_SEEDS))
def test_prefix_filter_has_no_false_negatives(a, b, seed):
    if percent := 100 * len(a & b) // len(a | b):
        assert set(select_prefix(np.array(list(a)), seed, percent)) & set(
            select_prefix(np.array(list(b)), seed, percent)
        )


def test_each_additional_ordering_prunes_dissimilar_pairs():
    rng = Random(2)
    shingle_sets = [np.array(rng.sample(range(60), 12)) for _ in range(60)]
    left, right = np.triu_indices(len(shingle_sets), 1)
    for seed in ORDER_SEEDS:
        has_overlap = (
            compute_intersection_sizes(
                [select_prefix(values, seed, 75) for values in shingle_sets],
                left,
                right,
            )
            > 0
        )
        assert 0 < has_overlap.mean() < 0.8
        left = left[has_overlap]
        right = right[has_overlap]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="1 to 100 percent"):
        jaccard.jaccard_join(documents(spark, []), percent=0)
