import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    prose,
    read_rows,
)
from tests.support import collect_sorted_tuples
from tractwise.llm.queries import repeated_passages
from tractwise.llm.substring_dedup import remove_repeats
from tractwise.llm.suffix_sort import adjacent_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=120).map(bytes),
    st.integers(8, 40),
)
def test_suffix_array_and_lcp_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_offsets = suffix_array(text, depth)
    prefixes = [data[offset : offset + depth] for offset in suffix_offsets]
    assert sorted(suffix_offsets) == list(range(len(data)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert adjacent_prefixes(text, suffix_offsets, depth).tolist() == expected_lcp


def test_repeated_passages_matches_brute_force(spark, corpus):
    report_df = repeated_passages(spark, corpus)
    assert_rows(
        report_df,
        brute_force.repeated_passages(read_rows(corpus, "documents", "doc_id", "text")),
    )
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )


@pytest.mark.parametrize("length", [12, 60])
def test_skewed_anchors_are_sharded_without_losing_matches(spark, as_if_large, length):
    rng = random.Random(length)
    shared_text = prose("line", 30)[: length - 2]
    affixes = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(300)]
    texts = [
        prefix + shared_text + suffix
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    masks = brute_force.duplicate_byte_masks([text.encode() for text in texts], length)
    expected = [
        [{"start": run.start(), "end": run.end()} for run in re.finditer(b"\1+", mask)]
        for mask in masks
    ]
    deduped_df = remove_repeats(
        documents(spark, list(enumerate(texts))), length, shard_passages=3
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id", "removed")) == list(
        enumerate(expected)
    )


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark,
        [
            (1, "<123456789>"),
            (2, "(123456789)"),
            (3, "abcde"),
            (4, "fghij"),
            (5, "abcdefghij"),
        ],
    )
    assert not any(
        row.removed for row in remove_repeats(docs_df.coalesce(1), 10).collect()
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    docs_df = documents(spark, [(1, "x0123456789é!"), (2, "y0123456789è?")])
    deduped_df = remove_repeats(docs_df, 10).select("kept_bytes", "kept_text")
    assert collect_sorted_tuples(deduped_df) == [(b"x\xa9!", "x!"), (b"y\xa8?", "y?")]
    assert_preserves_other_columns(
        lambda df: remove_repeats(df, 10), docs_df, "data", "anchor", "start"
    )
