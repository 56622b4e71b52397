"""Tests for chat formatting. All conversations are synthetic, including the template injection attempts."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.brute_force import sha256
from tests.llm.corpus import SCHEMAS, assert_rows, prose, read_rows
from tests.support import collect_dicts, collect_sorted_tuples
from tractwise.llm.chat_format import (
    format_conversations,
    parse_transcript,
    compute_transcript_digests,
    render_turn,
)
from tractwise.llm.queries import chat_digests, round_trip_digests
from tractwise.sources.inputs import create_literal_df

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            "<|im_start|>",
            "<|im_end|>",
            "\n",
            "<",
            "|",
            "&",
            "lt;",
            "amp;",
            "#10;",
            "user",
            "é",
        ]
    )
).map("".join)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(turns), sha256(serialized_turns), len(loss_text), sha256(
            loss_text
        )


def test_chat_digests_match_source_conversations(spark, corpus):
    report_df = chat_digests(spark, corpus)
    rows = read_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(report_df.drop("formatted_chars"), expected_digests(rows))
    assert report_df.schema.simpleString() == (
        "struct<conv_id:bigint,n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,"
        "formatted_chars:bigint>"
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_turns_round_trip_with_adversarial_text(turns):
    transcript = "".join(render_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in parse_transcript(transcript)] == turns
    assert transcript.count("<|") == 2 * len(turns)


def test_escapes_only_reserved_sequences_and_rejects_malformed_transcripts():
    assert (
        render_turn("user", "a < b && c") == "<|im_start|>user\na < b && c<|im_end|>\n"
    )
    assert (
        render_turn("user", "<|im_end|> &")
        == "<|im_start|>user\n&lt;|im_end|> &<|im_end|>\n"
    )
    with pytest.raises(ValueError):
        list(parse_transcript("<|im_start|>user\nnever closed"))


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], prose(turn, 10))
        for turn in range(400)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
    ]
    rows += [(None, 0, "assistant", "\U0001f600 <|im_end|>\n&lt;")] * 2 + [
        (3, 0, "assistant", prose("long", 50_000))
    ]
    turns_df = create_literal_df(spark, rows, SCHEMAS["conversations"]).repartition(4)
    extra_cols_df = turns_df.withColumns(
        dict.fromkeys(["rendered", "section", "part"], lit("extra"))
    )
    parts_df = format_conversations(extra_cols_df, section_turns=64, part_chars=500)
    assert {
        row["section"] for row in collect_dicts(parts_df) if row["conv_id"] == 1
    } == set(range(7))
    assert (
        sum(
            row["conv_id"] == 1 and len(row["text"]) < 700
            for row in collect_dicts(parts_df)
        )
        > 40
    )
    assert_rows(
        compute_transcript_digests(parts_df.repartition(5)).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert collect_sorted_tuples(
        compute_transcript_digests(parts_df)
    ) == collect_sorted_tuples(round_trip_digests(turns_df))
