import math
from datetime import date

import numpy as np
import pytest

from tests.brute_force import deliveries, services, storms
from tests.brute_force.common import key_getter, group_by, is_tract, known, mean
from tests.samples.builders import at, make_building_feature, make_page_body
from tests.support import assert_same_rows, collect_dicts, run_reference_sql
from tractwise.plans import predictions


@pytest.mark.also_larger
def test_damage_classifier_meets_holdout_auc_threshold(spark, data_dir):
    expected = [
        row
        for row in services.building_merge(data_dir)
        if row["damaged"] not in (0, 1) or row["id"] % 5 == 0
    ]
    rows = assert_same_rows(
        predictions.damage_classifier(spark, data_dir),
        expected,
        ignore=["probability", "predicted"],
    )
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in rows
    )
    intact_scores, damaged_scores = (
        np.array(known(group_by(rows, key_getter("damaged"))[label], "probability"))
        for label in (0, 1)
    )
    if min(len(intact_scores), len(damaged_scores)) >= 30:
        assert (damaged_scores[:, None] > intact_scores).mean() >= 0.88


def test_holdout_labels_do_not_leak_into_classifier(spark, make_data):
    def predict_probabilities(holdout_label):
        labels = {
            building_id: building_id % 2 if building_id % 5 else holdout_label
            for building_id in range(30)
        }
        buildings = [
            make_building_feature(
                building_id, damaged=label, damage_pct_10m=building_id % 2
            )
            for building_id, label in labels.items()
        ]
        input_dir = make_data(
            feature_pages=[(1, "damage", "s", 0, at(), make_page_body(buildings))]
        )
        return {
            row["id"]: round(row["probability"], 9)
            for row in collect_dicts(predictions.damage_classifier(spark, input_dir))
        }

    assert predict_probabilities(0) == predict_probabilities(1)


def test_classifier_handles_single_class_training_data(spark, make_data):
    buildings = [
        make_building_feature(building_id, damaged=0) for building_id in range(6)
    ]
    input_dir = make_data(
        feature_pages=[(1, "damage", "s", 0, at(), make_page_body(buildings))]
    )
    assert known(
        collect_dicts(predictions.damage_classifier(spark, input_dir)), "predicted"
    ) == [0, 0]


@pytest.mark.also_larger
def test_storm_rating_text_classifier_meets_accuracy_threshold(spark, data_dir):
    points = storms.storm_point_merge(data_dir)
    expected = [
        row
        for row in points
        if row["ef_rating"] not in storms.RATINGS or row["point_id"][-1] in "05"
    ]
    rows = assert_same_rows(
        predictions.storm_rating_model(spark, data_dir),
        expected,
        ignore=["predicted_rating"],
    )
    assert all(row["predicted_rating"] in storms.RATINGS for row in rows)
    is_correct = [
        row["ef_rating"] == row["predicted_rating"]
        for row in rows
        if row["ef_rating"] in storms.RATINGS
    ]
    if len(is_correct) >= 100:
        assert mean(is_correct) >= 0.65


@pytest.mark.also_larger
def test_life_expectancy_model_outperforms_mean_baseline(spark, data_dir):
    life_expectancies = deliveries.get_life_expectancy_lookup(data_dir)
    profiles = run_reference_sql(data_dir, "survey_place_profile")
    tracts = {
        row["geo_id"]
        for row in profiles
        if is_tract(row["geo_id"]) and row["date"] == date(2024, 12, 31)
    }
    training_tracts = {
        tract
        for tract in tracts
        if tract in life_expectancies and tract[-1] not in "05"
    }
    expected = [
        {"geo_id": tract, "life_expectancy": life_expectancies.get(tract)}
        for tract in tracts - training_tracts
    ]
    rows = assert_same_rows(
        predictions.life_expectancy_model(spark, data_dir),
        expected,
        ignore=["predicted_years"],
    )
    assert all(math.isfinite(row["predicted_years"]) for row in rows)
    labeled_rows = [row for row in rows if row["life_expectancy"] is not None]
    if len(labeled_rows) >= 30:
        labels = known(labeled_rows, "life_expectancy")
        training_mean = mean([life_expectancies[tract] for tract in training_tracts])
        assert math.dist(
            labels, known(labeled_rows, "predicted_years")
        ) <= 0.7 * math.dist(labels, [training_mean] * len(labels))
