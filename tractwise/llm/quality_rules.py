"""Quality filtering by the likelihood ratio of hashed n-grams in trusted text versus the corpus (Xie et al. 2023)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tractwise.llm.arrays import (
    Ragged,
    hash_spans,
    is_word_byte,
    mix,
    ngram_hashes,
    run_starts,
    find_runs,
    word_hashes,
)
from tractwise.llm.frames import iter_text_blocks, text_or_empty, with_text_metrics

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 8
_NGRAM_ORDERS = (1, 2)
_TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 17,
    prior: float = 4.0,
) -> np.ndarray:
    """Compute the log ratio of trusted to raw probability for each unigram and bigram hash bucket.

    Neither table is sampled. Additive smoothing gives each bucket ``prior`` trusted pseudocounts and a proportional
    number of raw ones, shrinking rare buckets towards 0. If either input has no words, all log ratios are 0.
    """
    trusted_counts = _bucket_counts(trusted_docs, buckets)
    raw_counts = _bucket_counts(raw_docs, buckets)
    if not (trusted_counts.any() and raw_counts.any()):
        return np.zeros(buckets)
    return np.log(
        (trusted_counts + prior)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + prior)
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.2,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add each text's statistics, its mean ``log_ratio`` per n-gram, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by an 8-gram repeated within the text). Texts with too few words or too much
    repetition fail the base rules. The rest are kept if they score at least ``min_log_ratio``. The default is slightly
    below 0, because good text scores 0 when the corpus matches the quality of the trusted subset.

    A text that is null or has no words gets zero counts and a log ratio of 0, and fails. Otherwise the conventions in
    ``tractwise.llm`` apply.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    docs_with_stats = with_text_metrics(
        docs,
        lambda texts: _compute_text_stats(texts, broadcast_ratios.value),
        _TEXT_STATS_SCHEMA,
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return docs_with_stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        partial(_count_partition, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _count_partition(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for texts in (block for batch in batches for block in iter_text_blocks(batch[0])):
        for ngrams in _ngram_buckets(word_hashes(texts), buckets):
            np.add.at(counts, ngrams.values, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _ngram_buckets(words: Ragged, buckets: int) -> list[Ragged]:
    ngrams_by_order = (ngram_hashes(words, order) for order in _NGRAM_ORDERS)
    return [
        Ragged(((ngrams.values >> 32) * buckets >> 32).view(np.int64), ngrams.offsets)
        for ngrams in ngrams_by_order
    ]


def _compute_text_stats(texts: Ragged, log_ratios: np.ndarray) -> dict:
    words = word_hashes(texts)
    in_word = is_word_byte(texts.values)
    ngrams_by_order = _ngram_buckets(words, len(log_ratios))
    total = sum(ngrams.sums(log_ratios[ngrams.values]) for ngrams in ngrams_by_order)
    count = sum(ngrams.sizes for ngrams in ngrams_by_order)
    return {
        "n_words": words.sizes,
        "word_chars": texts.sums(in_word & (texts.values & 0xC0 != 0x80), np.int64),
        "n_symbols": texts.sums(_SYMBOLS[texts.values], np.int64),
        "n_dup_lines": _count_duplicate_lines(texts, in_word),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": total / np.maximum(count, 1),
    }


def _count_duplicate_lines(texts: Ragged, in_word: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(texts, texts.values != ord("\n"))
    has_words = np.logical_or.reduceat(in_word, starts.values)
    lines = Ragged(
        hash_spans(texts.values, starts.values, lengths), starts.offsets
    ).where(has_words)
    order, is_first = _argsort_by_value_and_row(lines)
    return np.bincount(lines.rows[order[~is_first]], minlength=len(lines.sizes))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = ngram_hashes(words, _REPEAT_WORDS)
    order, is_first = _argsort_by_value_and_row(ngrams)
    starts = Ragged.ranges(words.offsets[:-1], ngrams.sizes).values[
        order[~(is_first & np.roll(is_first, -1))]
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[starts + offset] = True
    return words.sums(is_repeated, np.int64)


def _argsort_by_value_and_row(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes from the same row, and a mask marking the start of each group."""
    keys = hashes.values + np.repeat(
        mix(np.arange(len(hashes.sizes), dtype=np.uint64)), hashes.sizes
    )
    order = np.argsort(keys)
    return order, run_starts(keys[order])
