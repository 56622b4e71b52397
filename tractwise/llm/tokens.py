"""Tokenize documents with a ``tokenizers`` file and split the ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tractwise.llm.arrays import Ragged, bounded_slices, is_word_byte
from tractwise.llm.frames import iter_text_blocks, text_or_empty

_BLOCK_BYTES = 2 << 20
_CACHE_BYTES = 12 << 20
_BYTES_PER_CALL = 1 << 13
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame, max_tokens: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return ``(doc_id, piece, start, length, ids)`` rows.

    Documents longer than ``max_tokens`` are split into pieces of that length; only the first may be shorter. ``ids``
    holds little-endian uint32 values. The tokenizer file defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` and
    only needs to exist on the driver.

    Null or empty text yields one piece containing the end id. Rows with null or duplicate document ids are tokenized
    independently, other columns are ignored, and empty input yields no rows.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core. Workers cache broadcast values, so the encoder is reused across tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = state.value["encoder"] = state.value.get("encoder") or CachingEncoder(
            state.value["definition"]
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                ids = encoder.encode(texts)
                terminated_ids = Ragged.of_sizes(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes + 1
                )
                yield _pieces(batch["doc_id"][row_offset:], terminated_ids, max_tokens)
                row_offset += len(ids.sizes)
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        tokenize,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


class CachingEncoder:
    """Tokenizer wrapper that encodes several times faster by caching ids per word when this cannot affect output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_sizes(self._tokenizer)
            if _supports_word_splitting(self._tokenizer)
            else None
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Ragged) -> Ragged:
        if self._token_bytes is None:
            strings = texts.to_binary().cast(pa.string()).to_pylist()
            ids = (
                self._tokenizer.encode(string, add_special_tokens=False).ids
                for string in strings
            )
            return _unpack_ids(
                pa.array([np.array(text_ids, "<u4").tobytes() for text_ids in ids])
            )
        boundaries = _word_boundaries(texts)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = _unpack_ids(self._ids_of(words.dictionary).take(words.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. The earliest words seen are cached, as they tend to be frequent."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        parts = bounded_slices(pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(uncached[part]) for part in parts)]
        )
        if self._words.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one tokenizer call, then split the ids by word using token byte lengths."""
        strings = words.cast(pa.string()).to_numpy(False).tolist()
        (encoded,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, "<u4")
        token_starts = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return Ragged(
            ids, np.searchsorted(token_starts, Ragged.of_bytes(words).offsets)
        ).to_binary()


def _unpack_ids(packed: pa.Array) -> Ragged:
    data = Ragged.of_bytes(packed)
    return Ragged(data.values.view("<u4"), data.offsets // 4)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer encodes every byte unmodified and no token can cross ``_word_boundaries``."""
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    may_span_words = any(
        t.lstrip or t.rstrip or t.single_word or re.search(r"[\s.,]", t.content)
        for t in added_tokens
    )
    covers_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    return (
        is_plain_byte_level
        and covers_all_bytes
        and not may_span_words
        and tokenizer.normalizer is None
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens use one character per byte."""
    sizes = {id_: len(token) for token, id_ in tokenizer.get_vocab().items()}
    sizes |= {
        id_: len(token.content.encode())
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of positions where the byte-level regex always splits.

    Splits are guaranteed before whitespace that follows a visible character, after a single newline between two
    visible characters, and between a letter and a comma or period.
    """
    data = texts.values
    visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    # Match the UTF-8 lead bytes of U+00C0 to U+07FF, a two-byte range that contains no whitespace.
    is_lead_byte = data - np.uint8(0xC3) <= 0xDF - 0xC3
    visible |= is_lead_byte | np.roll(is_lead_byte, 1)
    alpha = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = visible[:-1] & ~is_word_byte(data[1:]) | alpha[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    mask[2:-1] |= visible[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
    mask[texts.offsets] = True
    return np.flatnonzero(mask)


def _pieces(doc_ids: pa.Array, ids: Ragged, max_tokens: int) -> pa.RecordBatch:
    pieces = Ragged.ranges(0, -(-ids.sizes // max_tokens))
    ends = ((ids.sizes - 1) % max_tokens + 1)[pieces.rows] + pieces.values * max_tokens
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pieces.rows),
            "piece": pieces.values.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged.of_sizes(ids.values, lengths).to_binary(),
        }
    )
