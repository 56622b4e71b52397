"""Search and question answering over report chunks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tractwise.functions.evaluation import evaluate_once
from tractwise.jobs import job
from tractwise.models.answering import (
    NO_ANSWER,
    answer,
    extract_cited_sources,
    quote_best_sentences,
)
from tractwise.models.completion import TextModel
from tractwise.models.embedding import Embedder
from tractwise.models.topics import fit_topics
from tractwise.operators.clustered_search import approximate_matches, build_shards
from tractwise.operators.keywords import keyword_matches
from tractwise.operators.partitioning import repartition_evenly
from tractwise.operators.retrieval import CHUNK_KEY, exact_matches, dot_with, hit_order
from tractwise.plans.report_index import (
    DEFAULT_EMBEDDER,
    build_index,
    current_chunks,
    with_vectors,
)
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

DEFAULT_HITS = 5
SAMPLE_QUESTION = "Which soil samples near the creek show high contamination levels?"


def search(
    index: DataFrame,
    question: str,
    columns: Sequence[str] = ("file_name", "pos", "chunk_text"),
    limit: int = DEFAULT_HITS,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Return the top-scoring chunks for one question, with ``hit_no``, the selected columns and ``score``.

    Pre-filter the index to search a subset of files. The embedder must match the one used to build the index.
    """
    query_vector = np.asarray(embedder([question])[0], float)
    scored = index.withColumn(
        "score",
        evaluate_once(dot_with(query_vector / (np.linalg.norm(query_vector) or 1))),
    ).where(col("score") > 0)
    hit = struct(*hit_order(), struct(*columns, "score").alias("hit"))
    top_hits = (
        scored.orderBy(*hit_order())
        .limit(limit)
        .agg(sort_array(collect_list(hit)).hit.alias("hits"))
    )
    return top_hits.select(posexplode("hits").alias("rank", "hit")).select(
        (col("rank") + 1).alias("hit_no"), "hit.*"
    )


@job
def report_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    question: str = SAMPLE_QUESTION,
    columns: Sequence[str] = ("file_name", "pos", "chunk_text"),
    limit: int = DEFAULT_HITS,
) -> DataFrame:
    """Index the reports and return the most relevant chunks for one question."""
    index = build_index(
        current_chunks(spark, data_dir), Warehouse(spark, output_dir), DEFAULT_EMBEDDER
    )
    return search(index, question, columns, limit)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search requests, filling null ``max_hits`` with the default."""
    return read_input(spark, data_dir, "search_requests").fillna(
        {"max_hits": DEFAULT_HITS}
    )


@job
def batch_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Index the reports and run an exact vector search for each request, applying its path prefix and hit limit."""
    index = build_index(
        current_chunks(spark, data_dir), Warehouse(spark, output_dir), embedder
    )
    return exact_matches(index, _request_vectors(spark, data_dir, embedder))


@job
def batch_search_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an approximate vector search on a stored cluster index, probing only the top clusters for each request."""
    warehouse = Warehouse(spark, output_dir)
    index = build_index(current_chunks(spark, data_dir), warehouse, DEFAULT_EMBEDDER)
    shards = warehouse.table("report_index_shards").replace(build_shards(index))
    return approximate_matches(
        shards, _request_vectors(spark, data_dir, DEFAULT_EMBEDDER)
    )


@job
def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the chunks for every request by BM25, which gives rare terms the most weight."""
    return keyword_matches(
        current_chunks(spark, data_dir), search_requests(spark, data_dir)
    )


@job
def report_semantic_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Index the chunks with a dense embedding model and rank them by semantic similarity to each request.

    Pass a pretrained model, such as an ``OnnxEmbedder``. Otherwise, a topic model is fitted on the reports.
    """
    chunks = current_chunks(spark, data_dir)
    if embedder is None:
        chunks = materialize(chunks)
        embedder = fit_topics(chunks.select("chunk_text"))
    index = build_index(
        chunks, Warehouse(spark, output_dir), embedder, "report_semantic_index"
    )
    return exact_matches(index, _request_vectors(spark, data_dir, embedder))


@job
def report_question_answering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TextModel = quote_best_sentences,
) -> DataFrame:
    """Answer each request from its top chunks using a language model, and write the answers with their citations.

    Each request retrieves up to its own ``max_hits`` chunks. The model is not called for requests with no matches.
    """
    chunks = materialize(current_chunks(spark, data_dir))
    requests = search_requests(spark, data_dir)
    hits = keyword_matches(chunks, requests)
    passages = chunks.join(materialize(hits), CHUNK_KEY).groupBy("request_id")
    passages = passages.agg(
        sort_array(collect_list(struct("hit_no", "file_name", "chunk_text"))).alias(
            "found"
        )
    )
    questions = repartition_evenly(requests.join(passages, "request_id", "left"))
    response = answer(col("query_text"), col("found.chunk_text"), model)
    answers = questions.withColumn("reply", response).select(
        "request_id",
        "query_text",
        when(col("found").isNull(), NO_ANSWER).otherwise(col("reply")).alias("answer"),
        concat_ws(
            ", ", extract_cited_sources(col("reply"), col("found.file_name"))
        ).alias("cited_files"),
        zeroifnull(array_size("found")).alias("n_passages"),
    )
    return Warehouse(spark, output_dir).table("report_answers").replace(answers)


def _request_vectors(
    spark: SparkSession, data_dir: str, embedder: Embedder
) -> DataFrame:
    return with_vectors(search_requests(spark, data_dir), "query_text", embedder).drop(
        "query_text"
    )
