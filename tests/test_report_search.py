import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import upper

from tests.brute_force import report_search as brute_force
from tests.brute_force.common import key_getter, group_by, known, table
from tests.samples.builders import at
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tractwise.models.answering import NO_ANSWER
from tractwise.models.embedding import HashingEmbedder
from tractwise.models.topics import fit_topics
from tractwise.operators.chunking import split_text
from tractwise.operators.clustered_search import approximate_matches, build_shards
from tractwise.operators.retrieval import exact_matches
from tractwise.plans import report_index, report_search
from tractwise.sources.inputs import create_literal_df
from tractwise.storage.folders import materialize

JOBS = [
    report_index.report_chunks,
    report_index.report_search_index,
    report_search.report_search,
    report_search.batch_search,
    report_search.keyword_search,
]
chunk_key = key_getter("file_name", "pos")


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_matches_reference(job, brute_force, spark, data_dir)


@given(st.text("ab# \n𝔸", max_size=200), st.integers(1, 30), st.integers(0, 29))
def test_chunks_respect_max_size_and_match_brute_force(text, size, overlap):
    chunks = split_text(text, size, overlap % size)
    assert chunks == brute_force.split(text, size, overlap % size)
    assert all(len(chunk) <= size for chunk in chunks)


@given(st.text("ab# \n", max_size=200), st.integers(1, 30))
def test_chunks_without_overlap_preserve_non_whitespace_characters(text, size):
    assert "".join("".join(split_text(text, size, 0)).split()) == "".join(text.split())


def test_overlap_must_be_less_than_chunk_size(spark, awkward_dir):
    with pytest.raises(ValueError, match="below the chunk size"):
        report_index.report_chunks(spark, awkward_dir, size=200, overlap=200)


def test_extractor_size_and_overlap_are_configurable(spark, make_data):
    input_dir = make_data(report_texts=[(1, "reports/a", at(), "one two six ten")])
    chunks_df = report_index.report_chunks(
        spark,
        input_dir,
        size=8,
        overlap=4,
        extractor=lambda df: df.withColumn("text", upper("text")),
    )
    assert collect_sorted_tuples(chunks_df.select("pos", "chunk_text")) == [
        (0, "ONE TWO"),
        (1, " TWO SIX"),
        (2, " SIX TEN"),
    ]


def test_question_columns_and_limit_are_configurable(spark, awkward_dir):
    hits_df = report_search.report_search(
        spark, awkward_dir, question="RADIUM, well?", columns=["chunk_id"], limit=2
    )
    assert hits_df.columns == ["hit_no", "chunk_id", "score"]
    assert_same_rows(
        hits_df,
        brute_force.rank_chunks(awkward_dir, brute_force.cosine_with("radium well"))[
            :2
        ],
    )


def test_request_block_size_does_not_affect_hits(spark, data_dir, as_if_large):
    chunks_df = report_index.with_vectors(
        report_index.current_chunks(spark, data_dir), "chunk_text", HashingEmbedder()
    )
    requests_df = report_index.with_vectors(
        report_search.search_requests(spark, data_dir), "query_text", HashingEmbedder()
    )
    assert_same_rows(
        exact_matches(chunks_df, requests_df, block_requests=2),
        brute_force.batch_search(data_dir),
    )
    shards_df = materialize(build_shards(chunks_df, shard_chunks=40, cluster_chunks=2))
    single_block_hits = collect_dicts(approximate_matches(shards_df, requests_df))
    assert_same_rows(
        approximate_matches(shards_df, requests_df, block_requests=2), single_block_hits
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("10m", True), ("20k", False)])
def test_requests_are_either_broadcast_or_replicated(
    spark, configure, threshold, broadcast
):
    # These requests take about 50 kB in memory and far less on disk.
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    vector_exprs = "array(1, 2) AS dimensions", "array(1D, 1D) AS weights"
    chunks_df = spark.range(3).selectExpr(
        "'a' AS file_name", "int(id) AS pos", *vector_exprs
    )
    requests_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS request_id", "'' AS path_prefix", "1 AS max_hits", *vector_exprs
    )
    hits_df = exact_matches(chunks_df, requests_df)
    assert collect_sorted_tuples(hits_df) == [
        (request_id, 1, "a", 0, 2.0) for request_id in range(1000)
    ]
    assert (
        "BroadcastExchange" in get_executed_plan(hits_df),
        "lane" in get_executed_plan(hits_df),
    ) == (broadcast, not broadcast)


@pytest.mark.also_larger
def test_approximate_search_has_exact_scores_and_high_recall(spark, data_dir):
    exact_hits = group_by(brute_force.batch_search(data_dir), key_getter("request_id"))
    approx_hits = group_by(
        sorted(
            collect_dicts(report_search.batch_search_approx(spark, data_dir)),
            key=key_getter("hit_no"),
        ),
        key_getter("request_id"),
    )
    assert approx_hits.keys() == exact_hits.keys()
    n_top_k_hits = 0
    for request_id, hits in approx_hits.items():
        kth_hit = exact_hits[request_id][-1]
        candidates = brute_force.rank_chunks(
            data_dir,
            brute_force.cosine_with(kth_hit["query_text"]),
            kth_hit["path_prefix"],
        )
        expected = [
            hit for hit in candidates if chunk_key(hit) in set(map(chunk_key, hits))
        ]
        assert known(hits, "hit_no") == known(exact_hits[request_id], "hit_no")
        assert list(map(chunk_key, hits)) == list(map(chunk_key, expected))
        assert known(hits, "score") == pytest.approx(known(expected, "score"))
        n_top_k_hits += sum(hit["score"] >= kth_hit["score"] - 1e-6 for hit in hits)
    assert n_top_k_hits >= 0.9 * sum(map(len, exact_hits.values()))


@pytest.mark.also_larger
def test_semantic_search_top_hit_usually_contains_a_query_term(spark, data_dir):
    chunks = {chunk_key(chunk): chunk for chunk in brute_force.report_chunks(data_dir)}
    answerable = {
        hit["request_id"]: hit for hit in brute_force.keyword_search(data_dir)
    }
    hits = collect_dicts(
        report_search.report_semantic_search(spark, data_dir).where("hit_no = 1")
    )
    top_chunks = {hit["request_id"]: chunks[chunk_key(hit)] for hit in hits}
    shared_terms = [
        top_chunks[key]["counts"].keys() & brute_force.terms(request["query_text"])
        for key, request in answerable.items()
    ]
    assert sum(map(bool, shared_terms)) >= 0.8 * len(answerable)


def test_topic_model_gives_cooccurring_words_similar_embeddings(spark):
    texts = [
        "creek stream water",
        "stream water river",
        "creek river",
        "radium thorium ore",
        "thorium uranium ore",
    ] * 3
    embedder = fit_topics(
        create_literal_df(
            spark, [(text,) for text in texts], "text string"
        ).repartition(3),
        topics=2,
    )
    creek, stream, uranium = (
        vector / (vector @ vector) ** 0.5
        for vector in embedder(["creek", "stream", "uranium"])
    )
    assert creek @ stream > 0.99 and abs(creek @ uranium) < 0.01


def test_answers_quote_cited_files(spark, data_dir):
    passages_by_request = group_by(
        brute_force.keyword_search(data_dir), key_getter("request_id")
    )
    answers = collect_dicts(report_search.report_question_answering(spark, data_dir))
    assert sorted(known(answers, "request_id")) == sorted(
        known(table(data_dir, "search_requests"), "request_id")
    )
    for row in answers:
        passages = passages_by_request[row["request_id"]]
        assert row["n_passages"] == len(passages)
        if passages:
            quote, first_file = (
                row["answer"].split(" [")[0],
                row["cited_files"].split(", ")[0],
            )
            assert any(
                quote in " ".join(hit["chunk_text"].split())
                for hit in passages
                if hit["file_name"] == first_file
            )
        else:
            assert (row["answer"], row["cited_files"]) == (NO_ANSWER, "")


def test_out_of_range_citations_are_ignored(spark, make_data):
    input_dir = make_data(
        report_texts=[(1, "reports/a", at(), "soil")],
        search_requests=[(1, "soil", None, None)],
    )
    answers_df = report_search.report_question_answering(
        spark, input_dir, model=lambda _: ["See [0], [1], [1] and [9]."]
    )
    assert collect_sorted_tuples(answers_df.select("cited_files")) == [("reports/a",)]
