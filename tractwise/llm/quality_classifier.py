"""Document quality scoring with an ordinal regression model trained on hashed text features."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    rint,
    xxhash64,
    zeroifnull,
)

from tractwise.llm.arrays import (
    Ragged,
    sliding_uint64,
    hash_spans,
    is_word_byte,
    lower_ascii,
    mix,
    ngram_hashes,
    run_starts,
    find_runs,
    word_hashes,
)
from tractwise.llm.frames import select_keyed_texts, with_text_metrics, working_tables
from tractwise.llm.ordinal import OrdinalModel, fit_ordinal

# Feature ids below this value are reserved for word shapes; terms use the remaining ids.
_WORD_SHAPE_BUCKETS = 1 << 16
_STEM_BYTES = range(4, 9)


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 10_000,
) -> OrdinalModel:
    """Train on ``(doc_id, grade)`` ratings (higher is better), using at most ``max_examples`` full documents.

    Examples are sampled by hash, and each group of exact or near duplicates shares a total sample weight of 1. Spark
    selects the ``max_terms`` most informative words and stems, and only those are used for training on the driver.
    Ratings with a null or no matching document are ignored. Duplicates count once; conflicting ratings each count.
    """
    ratings = ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    sample_order = [xxhash64("doc_id"), "doc_id", "grade"]
    labeled_docs = select_keyed_texts(docs).join(
        broadcast(ratings.orderBy(*sample_order).limit(max_examples)), "doc_id"
    )
    with working_tables() as store:
        examples = store(
            with_text_metrics(labeled_docs, _min_shingle_hash, "family long")
        )
        if examples.count() > max_examples:
            # The join can only produce more examples than ratings when document ids are duplicated.
            examples = store(
                examples.orderBy(*sample_order, "text_hash").limit(max_examples)
            )
        sample_weights = examples.groupBy("family").agg((1 / count("*")).alias("vote"))
        examples = examples.join(broadcast(sample_weights), "family")
        featurize = partial(
            _featurize_examples, _select_informative_terms(examples, max_terms)
        )
        featurized = with_text_metrics(
            examples, featurize, "features array<int>, shares array<float>"
        ).drop("text")
        sample = featurized.toArrow().sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "grade")]
        )

    features = Ragged.of_sizes(
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_value_length(sample["features"]),
    )
    feature_values = np.ones(len(features.values), np.float32)
    feature_values[features.values < _WORD_SHAPE_BUCKETS] = pc.list_flatten(
        sample["shares"]
    )
    pa.default_memory_pool().release_unused()
    return fit_ordinal(
        features,
        feature_values,
        sample["grade"].to_numpy(),
        sample["vote"].to_numpy(),
        _WORD_SHAPE_BUCKETS,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of at least ``min_grade``, by default the highest) and ``kept``.

    The ``min_probability`` threshold is inclusive. A text that is null or has no words has no features and is not
    kept. A model trained on no ratings returns null estimates and keeps all remaining texts. Otherwise the conventions
    in ``tractwise.llm`` apply.
    """
    min_grade_index = (
        len(model.grades) - 1
        if min_grade is None
        else np.searchsorted(model.grades, min_grade)
    )
    # Unknown features get index -1, which selects the appended zero weight.
    feature_index = pd.Index(model.features.astype(np.int64))
    weights = np.append(model.weights, 0.0)

    def predict(texts: Ragged) -> dict:
        features, feature_values, words = _extract_features(texts, feature_index)
        if not len(model.grades):
            nulls = [None] * len(words.sizes)
            return {
                "expected_grade": nulls,
                "tail_probability": nulls,
                "kept": words.sizes > 0,
            }
        tail_probs = model.tail_probabilities(
            features.sums(
                weights[feature_index.get_indexer(features.values)] * feature_values
            )
        )
        min_grade_prob = np.pad(tail_probs, ((0, 0), (0, 1)))[:, min_grade_index]
        expected_grade = tail_probs @ np.diff(model.grades, prepend=0)
        keep_mask = (min_grade_prob >= min_probability) & (words.sizes > 0)
        return {
            "expected_grade": expected_grade,
            "tail_probability": min_grade_prob,
            "kept": keep_mask,
        }

    return with_text_metrics(
        docs, predict, "expected_grade double, tail_probability double, kept boolean"
    )


def _min_shingle_hash(texts: Ragged) -> dict:
    """Return each text's minimum five-word shingle hash, a grouping key for exact and most near duplicates."""
    words = word_hashes(texts)
    shingles = ngram_hashes(words, 5)
    min_hashes = words.sums(words.values, np.uint64)
    np.minimum.at(min_hashes, shingles.rows, shingles.values)
    return {"family": min_hashes.view(np.int64)}


def _select_informative_terms(examples: DataFrame, limit: int) -> pd.Index:
    """Select the terms whose examples deviate most significantly from the weighted mean grade."""
    total_weight = F.sum("vote")
    weighted_sum = F.sum(col("vote") * col("grade"))
    (mean_grade,) = examples.agg(zeroifnull(weighted_sum / total_weight)).first()
    tokenized = with_text_metrics(
        examples,
        lambda texts: {"terms": _hash_terms(texts).to_lists()},
        "terms array<long>",
    )
    occurrences = tokenized.select(
        "grade", "vote", explode_outer("terms").alias("term")
    ).dropna()
    # Round the scores so that floating-point summation order does not affect tie-breaking.
    term_scores = occurrences.groupBy("term").agg(
        rint(
            1e6 * (weighted_sum - mean_grade * total_weight) ** 2 / (total_weight + 1)
        ).alias("evidence")
    )
    return pd.Index(
        term_scores.orderBy(desc("evidence"), "term")
        .limit(limit)
        .toArrow()["term"]
        .to_numpy()
    )


def _featurize_examples(vocabulary: pd.Index, texts: Ragged) -> dict:
    features, feature_values, _ = _extract_features(texts, vocabulary)
    return {
        "features": Ragged(
            features.values.astype(np.int32), features.offsets
        ).to_lists(),
        "shares": Ragged(feature_values.astype(np.float32), features.offsets)
        .where(features.values < _WORD_SHAPE_BUCKETS)
        .to_lists(),
    }


def _extract_features(
    texts: Ragged, vocabulary: pd.Index
) -> tuple[Ragged, np.ndarray, Ragged]:
    """Return each text's distinct feature ids, feature values and word hashes.

    Vocabulary terms are binary features, because a single toxic word matters regardless of text length. Word shapes
    (length, first and last byte class, repetition of the previous word) use the square root of relative frequency.
    """
    starts, lengths = find_runs(texts, is_word_byte(texts.values))
    words = Ragged(hash_spans(texts.values, starts.values, lengths), starts.offsets)
    shape_attrs = [
        np.minimum(lengths, 24),
        _BYTE_CLASSES[texts.values[starts.values]],
        _BYTE_CLASSES[texts.values[starts.values + lengths - 1]],
        run_starts(words.values, words.rows),
    ]
    attr_keys = np.concatenate(
        [
            words.rows << 10 | attr.astype(np.int64) << 2 | attr_id
            for attr_id, attr in enumerate(shape_attrs)
        ]
    )
    attr_keys, counts = np.unique(attr_keys, return_counts=True)
    shape_keys = attr_keys >> 10 << 32 | (
        mix((attr_keys & 1023).view(np.uint64)) % _WORD_SHAPE_BUCKETS
    ).view(np.int64)

    terms = _hash_terms(texts, vocabulary)
    keys = np.append(shape_keys, terms.rows << 32 | terms.values)
    feature_values = np.append(
        np.sqrt(counts / words.sizes[attr_keys >> 10]), np.ones(len(terms.values))
    )
    order = np.argsort(keys)
    offsets = np.searchsorted(keys[order] >> 32, np.arange(len(texts.offsets)))
    return Ragged(keys[order] & 0xFFFFFFFF, offsets), feature_values[order], words


def _hash_terms(texts: Ragged, vocabulary: pd.Index | None = None) -> Ragged:
    """Return the distinct hashes of each text's alphanumeric tokens and their stems.

    A stem is a prefix of a longer token. It lets the model generalize to inflections not seen in training.
    """
    data = lower_ascii(texts).values
    in_term = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    starts, lengths = find_runs(texts, in_term)

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        terms = np.maximum(hashes >> 33, _WORD_SHAPE_BUCKETS).view(np.int64)
        in_vocabulary = (
            slice(None) if vocabulary is None else vocabulary.get_indexer(terms) >= 0
        )
        return rows[in_vocabulary] << 32 | terms[in_vocabulary]

    rows, prefixes = starts.rows, sliding_uint64(data)[starts.values]
    keys = [pack_keys(rows, hash_spans(data, starts.values, lengths))]
    for size in _STEM_BYTES:
        longer_tokens = np.flatnonzero(lengths > size)
        rows, prefixes, lengths = (
            rows[longer_tokens],
            prefixes[longer_tokens],
            lengths[longer_tokens],
        )
        keys.append(pack_keys(rows, mix(prefixes << 8 * (8 - size))))
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return Ragged(
        keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(texts.offsets)))
    )
