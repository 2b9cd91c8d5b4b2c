"""Test exact deduplication against a dict-based reference, including under heavy hash collisions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from pricefall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash128,
)
from pricefall.llm.skew import HOT_KEY_ROW_THRESHOLD
from tests.llm.support import (
    collect_multiset,
    by_id,
    documents,
    make_edge_case_documents,
)

ROWS = [
    *make_edge_case_documents(),
    (11, "a b"),
    (12, "a  b"),
    (13, " a b"),
    *((100 + n, "hot") for n in range(2 * HOT_KEY_ROW_THRESHOLD)),
]
HASHES = {"real": hash128, "colliding": lambda text: length(text) % 2}


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        normalized_text: sorted(ids, key=by_id)
        for normalized_text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("content_hash", HASHES)
def test_assigns_duplicate_groups_and_keeps_one_row_per_group(spark, content_hash):
    expected = Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups().items()
        for rank, doc_id in enumerate(ids)
    )
    assert (
        collect_multiset(
            find_exact_duplicates(documents(spark, ROWS), HASHES[content_hash])
        )
        == expected
    )


@pytest.mark.parametrize("content_hash", HASHES)
def test_drop_exact_duplicates_keeps_first_row_per_group_unchanged(spark, content_hash):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, HASHES[content_hash])
    assert deduped_df.dtypes == docs_df.dtypes
    rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(docs_df)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        ids[0] for ids in groups().values()
    )
