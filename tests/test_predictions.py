"""Evaluate predictions on held-out features against a majority-class baseline."""

from __future__ import annotations

from collections import Counter

from tests.expected.features import filter_by_geometry_kind
from tests.support.geometry import POLYGON
from tests.support.tables import (
    get_test_data_dir,
    group_by_key,
    load_tables,
    read_rows,
    collect_rows,
    write_tables,
)
from topostack.jobs import predictions

LEVEL_COLUMN = "relatievehoogteligging"


def most_common_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def compute_accuracies(features, label, predicted, group_key):
    """Return the holdout accuracy of the model and of a per-group majority-class baseline."""
    labelled = [f for f in features if vars(f)[label] is not None]
    training_groups = group_by_key([f for f in labelled if f.feature_id % 5], group_key)
    baseline_labels = {
        key: most_common_label(vars(f)[label] for f in group)
        for key, group in training_groups.items()
    }
    held_out = [f for f in labelled if f.feature_id % 5 == 0]
    n_correct = sum(predicted[f.feature_id] == vars(f)[label] for f in held_out)
    n_baseline_correct = sum(
        baseline_labels.get(group_key(f)) == vars(f)[label] for f in held_out
    )
    return n_correct / len(held_out), n_baseline_correct / len(held_out)


def get_prediction_targets(features, label):
    targets = [f for f in features if vars(f)[label] is None or f.feature_id % 5 == 0]
    return sorted((f.feature_id, f.layer, vars(f)[label] is not None) for f in targets)


def test_level_predictions_beat_baseline_without_label_leakage(spark, tmp_path):
    tables = load_tables(get_test_data_dir("sf0.01"))
    result = sorted(
        collect_rows(predictions.predict_missing_levels(spark, tables.folder))
    )
    predicted = {row[0]: row[3] for row in result}
    accuracy, baseline_accuracy = compute_accuracies(
        tables.detail_features, "lvl", predicted, lambda f: f.layer
    )
    assert 1 - accuracy <= 0.75 * (1 - baseline_accuracy)

    rows = read_rows(tables.folder, "detail_features")
    relabelled_rows = [
        (
            r | {LEVEL_COLUMN: 7}
            if r["feature_id"] % 5 == 0 and r[LEVEL_COLUMN] is not None
            else r
        )
        for r in rows
    ]
    folder = write_tables(tmp_path, detail_features=relabelled_rows[::-1])
    assert (
        sorted(collect_rows(predictions.predict_missing_levels(spark, folder)))
        == result
    )


def test_missing_levels_are_imputed_with_levels_seen_in_training(spark, tables):
    result = sorted(
        collect_rows(predictions.predict_missing_levels(spark, tables.folder))
    )
    assert [row[:3] for row in result] == get_prediction_targets(
        tables.detail_features, "lvl"
    )
    training_levels = {f.lvl for f in tables.detail_features if f.feature_id % 5} - {
        None
    }
    assert {row[3] for row in result} <= training_levels


def test_road_surface_predictions_beat_baseline(spark):
    tables = load_tables(get_test_data_dir("sf0.01"))
    roads = [f for f in tables.detail_features if f.layer.startswith("BGT_WGL_")]
    result = sorted(
        collect_rows(predictions.predict_road_surface(spark, tables.folder))
    )
    assert [row[:3] for row in result] == get_prediction_targets(
        roads, "bgt_fysiekvoorkomen"
    )
    predicted = {row[0]: row[3] for row in result}
    accuracy, baseline_accuracy = compute_accuracies(
        roads, "bgt_fysiekvoorkomen", predicted, lambda f: f.layer
    )
    assert accuracy >= baseline_accuracy + 0.1


def test_layers_are_predicted_from_geometry_only(spark):
    tables = load_tables(get_test_data_dir("sf0.01"))
    polygons = filter_by_geometry_kind(tables.detail_features, POLYGON)
    result = sorted(
        collect_rows(predictions.suggest_layer_from_shape(spark, tables.folder))
    )
    assert [row[:2] for row in result] == [
        row[:2] for row in get_prediction_targets(polygons, "layer")
    ]
    assert all(
        is_suspect == (layer != suggested) for _, layer, suggested, is_suspect in result
    )
    predicted = {row[0]: row[2] for row in result}
    accuracy, baseline_accuracy = compute_accuracies(
        polygons, "layer", predicted, lambda f: None
    )
    assert accuracy >= baseline_accuracy + 0.2
    for duplicates in group_by_key(
        [f for f in polygons if f.feature_id in predicted], lambda f: f.wkb
    ).values():
        assert len({predicted[f.feature_id] for f in duplicates}) == 1


def test_levels_default_to_zero_and_surfaces_to_null_without_training_rows(
    spark, tmp_path
):
    road = {"layer": "BGT_WGL_rijbaan", "ogc_fid": 1}
    rows = [
        road | {"feature_id": 1},
        road | {"feature_id": 5, LEVEL_COLUMN: 2, "bgt_fysiekvoorkomen": "x"},
    ]
    folder = write_tables(tmp_path, detail_features=rows)
    assert [
        row[3]
        for row in collect_rows(predictions.predict_missing_levels(spark, folder))
    ] == [0, 0]
    assert [
        row[3] for row in collect_rows(predictions.predict_road_surface(spark, folder))
    ] == [None, None]
