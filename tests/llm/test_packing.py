import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    prose,
    read_rows,
)
from tests.support import collect_dicts
from tractwise.llm.arrays import Ragged
from tractwise.llm.packing import assemble_sequences, pack_pieces, plan_slots
from tractwise.llm.queries import packed_pieces
from tractwise.llm.tokens import CachingEncoder, token_pieces
from tractwise.sources.inputs import create_literal_df


def definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def best_fit_decreasing(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_contiguous_sequence_sizes(placements):
    """Return sorted sequence sizes, asserting that the ``(sequence_id, offset, length)`` placements are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


def test_packed_pieces_covers_each_token_once_and_matches_best_fit(spark, corpus):
    tokenizer = Tokenizer.from_str(definition())
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(sorted(range(len(ids), 0, -1024))):
            chunk = ids[max(0, end - 1024) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    report_df = packed_pieces(spark, corpus)
    assert_rows(report_df.drop("sequence_id", "offset"), expected)
    sizes = get_contiguous_sequence_sizes(
        map(tuple, report_df.select("sequence_id", "offset", "length").collect())
    )
    assert sizes == best_fit_decreasing([row[3] for row in expected], 1024)
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )


@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    placements, ranks = [], []
    for run in plan_slots(Counter(lengths), 20):
        for slot in range(run.pieces):
            sequence, position = divmod(slot, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + position * run.length,
                    run.length,
                )
            )
            ranks.append((run.length, run.first_rank + slot))
    assert get_contiguous_sequence_sizes(placements) == best_fit_decreasing(lengths, 20)
    assert sorted(ranks) == sorted(
        (length, lengths[:index].count(length)) for index, length in enumerate(lengths)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = CachingEncoder(definition(name))
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000a1.,é\u07ff中\0"]
    fragments += ["  ", "'s", "'", "<|endoftext|>", "\U0001f600", "The"]

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=20).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(Ragged.of_bytes(pa.array(texts))).to_lists().to_pylist()
            == expected
        )

    assert_encodings_match()


def test_assembled_sequences_contain_piece_token_ids(spark):
    packed_df = pack_pieces(
        token_pieces(
            documents(spark, [(n, prose(n, 3 * n)) for n in range(15)]), 32, 2
        ),
        32,
    )
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for piece in collect_dicts(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_pack_pieces_preserves_other_columns_and_rejects_oversized_pieces(spark):
    pieces_df = create_literal_df(
        spark, [(1, 0, 5), (2, 0, 5), (3, 0, 3)], "doc_id long, piece int, length long"
    )
    assert_preserves_other_columns(
        lambda df: pack_pieces(df, 8),
        pieces_df,
        "row",
        "rank",
        "salt",
        "slot",
        "pieces",
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 4)
