"""Okapi BM25 keyword relevance, computed with sparse vectors indexed by term."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    log1p,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tractwise.functions.text import terms
from tractwise.operators.retrieval import CHUNK_KEY, exact_matches
from tractwise.storage.folders import materialize

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75


def keyword_matches(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top BM25 matches for each request's ``query_text`` against the chunks' ``chunk_text``.

    The corpus is never shuffled: term frequencies are computed within each row, and document frequencies
    are aggregated only for the query terms.
    """
    term_counts = materialize(_term_counts(chunks))
    n_chunks, mean_length = term_counts.agg(count("*"), avg("length")).first()
    length_norm = K1 * (1 - B + B * col("length") / (mean_length or 1.0))
    weights = transform("counts", lambda tf: (K1 + 1) * tf / (tf + length_norm))

    request_cols = ["request_id", "path_prefix", "max_hits"]
    query_terms = requests.select(
        *request_cols, explode(array_distinct(terms(col("query_text")))).alias("term")
    )
    matched_terms = term_counts.select(explode("dimensions").alias("term")).join(
        query_terms, "term", "left_semi"
    )
    idf = log1p((n_chunks - count("*") + 0.5) / (count("*") + 0.5))
    weighted_terms = query_terms.join(
        matched_terms.groupBy("term").agg(idf.alias("rarity")), "term"
    )
    vectors = weighted_terms.groupBy(*request_cols).agg(
        sort_array(collect_list(struct("term", "rarity"))).alias("terms")
    )
    vectors = vectors.select(
        *request_cols,
        col("terms.term").alias("dimensions"),
        col("terms.rarity").alias("weights"),
    )
    return exact_matches(term_counts.withColumn("weights", weights), vectors)


def _term_counts(chunks: DataFrame) -> DataFrame:
    """Return each chunk's distinct terms and their ``counts`` by run-length encoding the sorted terms."""
    sorted_terms = col("ordered")
    ends = col("ends")
    run_ends = transform(
        sorted_terms,
        lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
    )
    return (
        chunks.withColumn("ordered", sort_array(terms(col("chunk_text"))))
        .withColumn("ends", array_compact(run_ends))
        .select(
            *CHUNK_KEY,
            array_size(sorted_terms).alias("length"),
            transform(ends, lambda end: sorted_terms[end - 1]).alias("dimensions"),
            transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1))).alias(
                "counts"
            ),
        )
    )
