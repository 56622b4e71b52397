import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    prose,
    read_rows,
)
from tests.support import get_executed_plan
from tractwise.llm.frames import materialize
from tractwise.llm.lm_scoring import _context_tree_scores, score_documents
from tractwise.llm.queries import model_scores


def test_baseline_scores_match_brute_force_unigram_model(spark, corpus):
    report_df = model_scores(spark, corpus)
    expected = brute_force.unigram_scores(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_rows(report_df.drop("score", "bits_per_byte"), expected)
    assert all(-1e9 < row.score < 0 for row in report_df.collect())
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,"
        "score:double,bits_per_byte:double>"
    )


@pytest.mark.parametrize(("depth", "head_keys"), [(0, 1000), (3, 20)])
def test_context_tree_scores_match_brute_force_for_any_head_size(
    spark, depth, head_keys
):
    training = [prose(1, 60), prose(2, 40), "Ka  ka\nKA", "", None]
    texts = [*training, prose(3, 15), "zzz 中", " "]
    scored_df = score_documents(
        documents(spark, list(enumerate(texts))), col("doc_id") < 5, depth, head_keys
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        enumerate(brute_force.context_tree_scores(training, texts, depth)),
    )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    docs = [
        *((i, prose(i, 300)) for i in range(20)),
        (-1, prose(-99, 200)),
        (-2, prose(-99, 200)[::-1]),
    ]
    scored_df = score_documents(documents(spark, docs), expr("doc_id >= 0"))
    bits_per_byte = dict(scored_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 2.5 and bits_per_byte[-2] > 2 * bits_per_byte[-1]


def test_untrained_model_scores_eight_bits_per_byte_and_preserves_other_columns(spark):
    docs_df = documents(spark, [(1, "some text")])
    untrained_df = score_documents(docs_df, lit(False), 1)
    assert_rows(
        untrained_df.select("n_known", "base_score", "bits_per_byte"), [(0, 0.0, 8.0)]
    )
    assert_preserves_other_columns(
        lambda df: score_documents(df, lit(True), 0), docs_df, "key", "training", "rare"
    )


def test_does_not_broadcast_tables_that_scale_with_corpus_size(spark):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    record_plan_and_materialize(
        _context_tree_scores(
            documents(spark, [(1, prose(1, 40))]),
            lit(True),
            1,
            5,
            record_plan_and_materialize,
        )
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert sum(plan.count("SortMergeJoin") for plan in plans) == 3
