import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    prose,
    read_rows,
)
from tractwise.llm.arrays import Ragged
from tractwise.llm.ordinal import fit_ordinal
from tractwise.llm.quality_classifier import fit_quality_model, grade_documents
from tractwise.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tractwise.llm.queries import document_grades, quality_rule_results
from tractwise.llm.tables import read_ratings, read_table
from tractwise.sources.inputs import create_literal_df


@pytest.fixture
def rated(spark):
    """Return the documents, training ratings and held-out labels."""
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    is_held_out = col("doc_id") % 4 == 0
    labels_df = read_table(spark, data_dir, "labels").where(is_held_out)
    return (
        read_table(spark, data_dir, "documents"),
        read_ratings(spark, data_dir).where(~is_held_out),
        labels_df,
    )


def compute_retention_rates(scored_df, labels_df):
    category = expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    return dict(
        scored_df.join(labels_df, "doc_id")
        .groupBy(category)
        .agg(avg(col("kept").cast("int")))
        .collect()
    )


def test_classifier_filters_held_out_junk_and_toxic_documents(rated):
    docs_df, ratings_df, labels_df = rated
    retention_rates = compute_retention_rates(
        grade_documents(docs_df, fit_quality_model(docs_df, ratings_df)), labels_df
    )
    assert (
        retention_rates["clean"] > 0.98
        and retention_rates["junk"] < 0.1
        and retention_rates["toxic"] < 0.05
    )


def test_classifier_generalizes_to_unseen_inflections_despite_duplicate_documents(
    spark,
):
    # "blorg" is a made-up toxic stem with a different suffix in each distinct document that contains it.
    texts = {
        doc_id: prose(doc_id, 60) + f" blorg{doc_id}" * (doc_id % 2)
        for doc_id in range(70)
    }
    texts |= dict.fromkeys(
        range(100, 200),
        f"{prose('copy', 60)} blorg0 some other words that only the copies have",
    )
    ratings = [
        (doc_id, int("blorg" not in text))
        for doc_id, text in texts.items()
        if not 60 <= doc_id < 70
    ]
    docs_df = documents(spark, list(texts.items()))
    model = fit_quality_model(
        docs_df,
        create_literal_df(spark, ratings, "doc_id long, grade int"),
        max_terms=1,
    )
    predictions_df = grade_documents(docs_df, model).select("doc_id", "kept")
    assert_rows(
        predictions_df,
        [(doc_id, "blorg" not in text) for doc_id, text in texts.items()],
    )


def test_max_examples_is_enforced_with_duplicate_ids(spark):
    docs_df = documents(spark, [(index % 2, prose(index, 30)) for index in range(20)])
    ratings_df = create_literal_df(spark, [(0, 0), (1, 1)], "doc_id long, grade int")
    assert len(fit_quality_model(docs_df, ratings_df, max_examples=1).grades) == 1


def test_classifier_grades_every_row(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    report_rows = document_grades(spark, corpus).collect()
    assert Counter(row.doc_id for row in report_rows) == Counter(
        doc_id for doc_id, _ in docs
    )
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in report_rows
    )
    empty_doc_ids = {
        doc_id for doc_id, text in docs if not brute_force.split_words(text)
    } - {None}
    assert not any(row.kept for row in report_rows if row.doc_id in empty_doc_ids)


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_values = rng.normal(size=(5000, 3))
    grades = np.searchsorted(
        thresholds, feature_values @ weights + rng.logistic(size=5000)
    )
    feature_indices = Ragged.of_sizes(np.tile(np.arange(3), 5000), np.full(5000, 3))
    model = fit_ordinal(
        feature_indices, feature_values.ravel(), grades, np.ones(5000), always_below=3
    )
    assert model.weights == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, None, True)),
        ([(1, 2), (1, None)], (2.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_classifier_handles_fewer_than_two_distinct_grades(spark, ratings, verdict):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(
        docs_df, create_literal_df(spark, ratings, "doc_id long, grade int")
    )
    assert_rows(
        grade_documents(docs_df, model, 2).drop("text"),
        [(1, *verdict), (2, *verdict[:2], False)],
    )
    assert_preserves_other_columns(
        lambda df: grade_documents(df, model), docs_df, "grade", "features"
    )


def test_rule_statistics_match_brute_force(spark, corpus):
    report_df = quality_rule_results(spark, corpus)
    expected = brute_force.rule_statistics(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_rows(report_df.drop("kept", "log_ratio"), expected)
    assert not any(row.kept and row.base_failed for row in report_df.collect())
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,log_ratio:double>"
    )


def test_log_ratio_matches_unhashed_reference_and_preserves_other_columns(spark):
    def extract_ngrams(text):
        return brute_force.ngrams(text.split(), 1) + brute_force.ngrams(text.split(), 2)

    texts = [prose(1, 25), prose(2, 25), "buy now " * 10]
    trusted_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    expected_log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 4)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 4)
        )
        for ngram in raw_counts
    }
    docs_df = documents(spark, list(enumerate(texts)))
    log_ratios = fit_log_ratios(docs_df.where("doc_id = 0"), docs_df)
    expected = [
        float(np.mean([expected_log_ratios[ngram] for ngram in extract_ngrams(text)]))
        for text in texts
    ]
    assert_rows(
        apply_quality_rules(docs_df, log_ratios).select("doc_id", "log_ratio"),
        enumerate(expected),
    )
    assert_preserves_other_columns(
        lambda df: apply_quality_rules(df, log_ratios), docs_df, "bucket"
    )


def test_rules_filter_held_out_junk_documents(rated):
    docs_df, ratings_df, labels_df = rated
    log_ratios = fit_log_ratios(
        docs_df.join(ratings_df.where("grade = 2"), "doc_id", "left_semi"), docs_df
    )
    retention_rates = compute_retention_rates(
        apply_quality_rules(docs_df, log_ratios).where("NOT base_failed"), labels_df
    )
    assert retention_rates["clean"] > 0.98 and retention_rates["junk"] < 0.1
