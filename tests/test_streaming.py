"""Test that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tests.expected import changes as expected
from tests.support.deliveries import (
    SHP_POINT,
    build_zip_archive,
    build_shapefile,
    build_store_rows,
)
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    read_rows,
    collect_rows,
)
from topostack.session import settings
from topostack.sources.tables import read_table
from topostack.storage import versions
from topostack.storage.scratch import materialize
from topostack.streaming.changes import LatestState, LevelCounts


def split_shuffled_changes(tables):
    rows = read_rows(tables.folder, "feature_changes")
    random.Random(3).shuffle(rows)
    return [
        build_arrow_table("feature_changes", batch)
        for batch in (rows[::2], rows[1::2] + rows[:40])
    ]


def test_latest_state_ignores_arrival_order_and_quarantines_invalid_changes(
    spark, tables, tmp_path
):
    for batch_id, batch in enumerate(split_shuffled_changes(tables)):
        job = LatestState(spark, str(tmp_path))
        job.merge(spark.createDataFrame(batch), batch_id)
    latest_ids = sorted(
        row.change_id for row in job.objects().select("change_id").collect()
    )
    assert latest_ids == sorted(row[2] for row in expected.stream_apply_changes(tables))
    invalid_ids = {c.change_id for c in tables.feature_changes} - {
        c.change_id for c in expected.get_valid_changes(tables)
    }
    assert sorted(row[0] for row in collect_rows(job.invalid.read())) == sorted(
        invalid_ids
    )


def test_level_counts_recover_from_failure_between_table_commits(
    spark, tables, tmp_path, monkeypatch
):
    def create_job():
        return LevelCounts(
            read_table(spark, tables.folder, "detail_features"), str(tmp_path)
        )

    def fail_on_latest(folder, state, commit=versions.commit):
        if folder.endswith("latest"):
            raise OSError("a storage failure made up for the test")
        commit(folder, state)

    first_batch_df, second_batch_df = map(
        spark.createDataFrame, split_shuffled_changes(tables)
    )
    create_job().merge(first_batch_df, 0)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made up"):
        patched.setattr(versions, "commit", fail_on_latest)
        create_job().merge(second_batch_df, 1)
    create_job().merge(second_batch_df, 1)
    assert_same_rows(
        collect_rows(create_job().counts()), expected.stream_level_counts(tables)
    )


def names(job):
    return sorted(row.cells["STRING:name"] for row in job.records().collect())


def build_named_point_shapefile(*point_names):
    return build_shapefile(
        "post",
        SHP_POINT,
        [[[(0, 0)]]] * len(point_names),
        [("name", "C", 9, 0)],
        [[name] for name in point_names],
    )
