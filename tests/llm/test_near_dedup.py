import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    edited,
    prose,
    read_rows,
)
from tractwise.llm.arrays import Ragged, mix
from tractwise.llm.near_dedup import group_near_duplicates
from tractwise.llm.queries import near_duplicate_groups
from tractwise.llm.sketches import super_minhash

RESULT = ["doc_id", "n_shingles", "component_id", "kept"]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    report_df = near_duplicate_groups(spark, corpus)
    assert_rows(
        report_df,
        brute_force.near_duplicate_groups(
            read_rows(corpus, "documents", "doc_id", "text")
        ),
    )
    assert (
        report_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )


def test_finds_all_groups_with_skewed_buckets_chains_and_borderline_pairs(
    spark, as_if_large
):
    base = prose("crowd", 150)
    passage = prose("shared", 60)
    chain = [prose("chain", 150)]
    for step in range(40):
        chain.append(edited(chain[-1], step, 2))
    variant = edited(base, "cousin", 1)
    texts = [edited(base, i, 1 + i % 4) for i in range(150)] + chain
    texts += [f"{variant} {i}" for i in range(40)] + [
        f"{passage} {prose(n, n)}" for n in range(40)
    ]
    docs = list(enumerate(texts))
    grouped_df = group_near_duplicates(documents(spark, docs), 85, block_sets=16)
    assert_rows(grouped_df.select(*RESULT), brute_force.near_duplicate_groups(docs))


def test_groups_pair_at_exact_threshold_and_preserves_other_columns(spark):
    words = [f"w{i}" for i in range(24)]
    docs_df = documents(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))],
    )
    expected = [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)]
    assert_rows(group_near_duplicates(docs_df, 85).select(*RESULT), expected)
    assert_preserves_other_columns(
        group_near_duplicates, docs_df, "digest", "node", "buckets"
    )


@pytest.mark.parametrize("elements", [1, 3, 200])
def test_early_stopping_matches_full_permutation_signature(elements):
    values = mix(np.arange(elements, dtype=np.uint64))
    size = 16
    expected = [1 << 64] * size
    for state in values[:, None]:
        permutation = list(range(size))
        for rank in range(size):
            state = mix(state)
            swap_index = rank + ((int(state[0]) & 0xFFFFFF) * (size - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[permutation[rank]] = min(
                expected[permutation[rank]], rank << 40 | int(state[0]) >> 24
            )
    assert (
        super_minhash(Ragged.of_sizes(values, np.array([0, elements])), size)[
            1
        ].tolist()
        == expected
    )


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    unions = mix(np.arange(500 * 40, dtype=np.uint64)).reshape(500, 40)
    left, right = (
        Ragged.of_sizes(part.ravel(), np.full(500, 30))
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (super_minhash(left, 128) == super_minhash(right, 128)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128
