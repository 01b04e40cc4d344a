from pathlib import Path

import pytest

from orderlake.llm import frames
from orderlake.session import checkpoint_to_storage


@pytest.mark.parametrize("join", [frames.join_counted, frames.join_shared])
def test_joins_return_all_matches_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch, join
):
    monkeypatch.setattr(frames, "_HOT_KEYS", 2)
    df = spark.range(3000).selectExpr(
        "id AS key", "IF(id % 3 = 0, -1, id % 20) AS group"
    )
    counts_df = df.filter("group != 7").groupBy("group").count()
    expected = df.join(counts_df, "group")
    assert sorted(join(df, counts_df, "group")[expected.columns].collect()) == sorted(
        expected.collect()
    )


def test_bitmap_collisions_do_not_affect_join_result(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", 2)
    df = spark.range(-500, 500).selectExpr("id AS key")
    result_df = frames.join_few(df, df.filter("key % 63 = 0"))
    assert sorted(row.key for row in result_df.collect()) == list(range(-441, 500, 63))


def test_stored_step_disables_vectored_io_and_restores_settings(spark, settings):
    conf_keys = (
        "parquet.hadoop.vectored.io.enabled",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    )
    settings({conf_keys[1]: "12345"})

    @frames.stored_step
    def assert_vectored_io_disabled(df):
        assert spark.conf.get(conf_keys[0], None) == "false"
        return df

    assert_vectored_io_disabled(spark.range(1))
    assert [spark.conf.get(key, None) for key in conf_keys] == [None, "12345"]


def test_stored_step_cleans_up_intermediate_checkpoints(spark):
    @frames.stored_step
    def duplicate_rows(df):
        return checkpoint_to_storage(checkpoint_to_storage(df).union(df))

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert duplicate_rows(spark.range(3)).count() == 6
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
