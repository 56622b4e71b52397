"""Text scoring with language models trained on the corpus: context-tree weighting and a word unigram baseline.

Context-tree weighting (Willems et al. 1995) encodes a byte as eight binary decisions. A *node* is a context of up to
``depth`` preceding bytes plus the bit prefix of the current byte. It counts the zeros and ones that followed, and its
weighted probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. The tree is stored as one table per depth: aggregations propagate the probabilities bottom-up, and joins
propagate the mixture weights top-down.
"""

import math
from functools import partial, reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    signum,
    when,
    zeroifnull,
)

from tractwise.llm.arrays import (
    Ragged,
    sliding_uint64,
    is_word_byte,
    lower_ascii,
    word_hashes,
)
from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    document_key,
    materialize,
    join_lookup,
    working_tables,
)
from tractwise.llm.key_tables import HEAD_KEYS, count_keys, sum_weights

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY_BYTE = 0xFF


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Train models on the rows where ``is_training`` is true, then score every text with the frozen models.

    A text is tokenized into words, with A-Z lower-cased, plus one end token. The baseline adds ``n_tokens``,
    ``n_known``, ``train_tokens`` and ``base_score``, the log10 probability with add-one smoothing. The context tree
    encodes the bytes of the tokens, with a space after each word, and adds the log10 probability ``score`` and the code
    length ``bits_per_byte``. ``head_keys`` limits the broadcast size and does not affect the result.

    A null text or one without words has only the end token. Duplicate rows are each counted and get the same score.
    With no training rows, ``base_score`` is 0 and every byte costs 8 bits. Otherwise the conventions of
    ``tractwise.llm`` apply.
    """
    if not 0 <= depth <= 6:
        raise ValueError("The depth must be from 0 to 6 bytes.")
    with working_tables() as store:
        baseline = _unigram_scores(docs, is_training, head_keys, store)
        scores = materialize(
            join_lookup(
                baseline,
                _context_tree_scores(docs, is_training, depth, head_keys, store),
                DOCUMENT_KEY_COLUMNS,
            )
        )
    return join_lookup(docs, scores, document_key(), "left")


def _context_tree_scores(
    docs: DataFrame,
    is_training: Column,
    depth: int,
    head_keys: int,
    store: Materializer,
) -> DataFrame:
    extract_ngrams = partial(_byte_ngrams, depth)
    ngram_counts = store(count_keys(docs, is_training, extract_ngrams))
    doc_scores = sum_weights(
        docs,
        extract_ngrams,
        store(_ngram_scores(ngram_counts, depth, store)),
        head_keys,
        store,
    )
    return doc_scores.select(
        *DOCUMENT_KEY_COLUMNS,
        "score",
        (-col("score") * math.log2(10) / col("n_keys")).alias("bits_per_byte"),
    )


def _unigram_scores(
    docs: DataFrame, is_training: Column, head_keys: int, store: Materializer
) -> DataFrame:
    token_counts = store(count_keys(docs, is_training, _hash_tokens))
    total_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    score = log10((col("count") + 1) / (total_tokens + vocab_size + 1))
    token_scores = token_counts.select(
        "key", "seen", signum("count").alias("known"), score.alias("base_score")
    )
    return sum_weights(docs, _hash_tokens, token_scores, head_keys, store).select(
        *DOCUMENT_KEY_COLUMNS,
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _hash_tokens(texts: Ragged) -> Ragged:
    words = word_hashes(lower_ascii(texts))
    return Ragged.of_sizes(
        np.insert(words.values >> 1, words.offsets[1:], 0), words.sizes + 1
    )


def _byte_ngrams(depth: int, texts: Ragged) -> Ragged:
    """Return one integer per encoded byte, with that byte in the low bits and the ``depth`` preceding bytes above."""
    space_terminated = Ragged.of_sizes(
        np.insert(lower_ascii(texts).values, texts.offsets[1:], ord(" ")),
        texts.sizes + 1,
    )
    in_word = is_word_byte(space_terminated.values)
    normalized = Ragged(
        np.where(in_word, space_terminated.values, np.uint8(ord(" "))),
        space_terminated.offsets,
    )
    token_bytes = normalized.where(in_word | np.roll(in_word, 1))
    padded = np.insert(
        token_bytes.values, np.repeat(token_bytes.offsets, depth + 1), _BOUNDARY_BYTE
    )
    ngrams = sliding_uint64(padded)[: len(padded) - depth].byteswap() >> 8 * (7 - depth)
    boundary_offsets = token_bytes.offsets + (depth + 1) * np.arange(
        len(token_bytes.offsets)
    )
    is_valid = np.ones(len(ngrams), bool)
    is_valid[0] = False
    is_valid[(boundary_offsets[1:, None] - np.arange(depth)).ravel()] = False
    return Ragged.of_sizes(ngrams[is_valid], token_bytes.sizes + 1)


def _ngram_scores(
    ngram_counts: DataFrame, depth: int, store: Materializer
) -> DataFrame:
    """Return ``(key, seen, score)`` for each n-gram.

    Contexts unseen in training become zero-count nodes, which do not affect the mixture.
    """
    decisions = ngram_counts.withColumn(
        "done", explode(sequence(lit(0), lit(7)))
    ).withColumns(
        {
            "node": expr("key & -256 | shiftright(key & 255 | 256, 8 - done)"),
            "bit": expr("shiftright(key, 7 - done) & 1"),
        }
    )
    bit_counts = expr("sum(count * (1 - bit)) AS zeros"), expr(
        "sum(count * bit) AS ones"
    )
    leaves = decisions.groupBy("node").agg(*bit_counts)
    levels = [
        store(
            leaves.withColumns({"weighted": _log_kt_estimate(), "own_share": lit(1.0)})
        )
    ]
    for context_bytes in reversed(range(depth)):
        levels.append(store(_aggregate_parent_nodes(levels[-1], context_bytes)))

    # Force sort-merge joins. Spark would otherwise broadcast, because it estimates sizes from the compressed files and
    # ignores that each n-gram explodes into eight decisions.
    mixture = _mix_node_estimates(
        levels.pop().withColumns({"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)})
    )
    for context_bytes in range(depth):
        mixture = _mix_node_estimates(
            join_lookup(
                levels.pop(),
                mixture.hint("merge"),
                {"node": _ancestor_key(context_bytes)},
            )
        )
    probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    scored_decisions = decisions.join(mixture.hint("merge"), "node")
    return scored_decisions.groupBy("key", "seen").agg(
        F.sum(log10(probability)).alias("score")
    )


def _ancestor_key(context_bytes: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * (context_bytes + 1)) - 1)


def _aggregate_parent_nodes(children: DataFrame, context_bytes: int) -> DataFrame:
    """Aggregate child nodes into their parent level.

    ``own_share`` is the fraction of a node's weighted probability contributed by its own KT estimate.
    """
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
    parents = (
        children.groupBy(_ancestor_key(context_bytes).alias("node"))
        .agg(*sums)
        .withColumn("own", _log_kt_estimate())
    )
    log_ratio = col("weighted") - col("own")
    log_mean = greatest("own", "weighted") + log1p(exp(-F.abs(log_ratio))) - math.log(2)
    return parents.withColumns(
        {"weighted": log_mean, "own_share": 1 / (1 + exp(log_ratio))}
    ).drop("own")


def _mix_node_estimates(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to the mixture, scaled by its share of ``rest``, the weight left by shorter contexts."""
    weight = col("rest") * col("own_share") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("zero") + weight * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight * (col("ones") + 0.5)).alias("one"),
        (col("rest") * (1 - col("own_share"))).alias("rest"),
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's zero and one counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for accuracy to nine decimal places."""
    shifted = value + 8
    correction = (
        1 / 12 - (1 / 360 - 1 / 1260 / (shifted * shifted)) / (shifted * shifted)
    ) / shifted
    rising_factorial = reduce(mul, (value + i for i in range(8)))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + correction
        - log(rising_factorial)
    )
