import os
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.plans.upkeep import compact_partitions
from orderlake.schema import LONG, STAGED_ORDER_SCHEMA, STRING, nullable_schema
from orderlake.session import run_in_parallel
from orderlake.sinks.keyed import build_totals_table
from orderlake.sinks.tables import ConflictError, Step, Table
from orderlake.warehouse.layers import staging_table, upload_staging_table
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    staged,
    values,
    write_parquet,
)


@pytest.fixture
def orders(spark):
    return lambda *order_ids: create_df(
        spark, [staged(order_id) for order_id in order_ids], STAGED_ORDER_SCHEMA
    )


@pytest.fixture(params=[staging_table, upload_staging_table])
def table(request, spark, tmp_path) -> Table:
    return request.param(spark, str(tmp_path / "a table"))


def ids(table: Table) -> list[str]:
    return values(table.read(), "order_id")


def test_ensure_creates_table_with_schema_and_preserves_rows(spark, table, orders):
    assert Table(spark, table.ensure().path).read().schema == STAGED_ORDER_SCHEMA
    table.append(orders("A"))
    assert ids(table.ensure()) == ["A"]
    assert table.read().schema == STAGED_ORDER_SCHEMA


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_per_job_and_step(table, orders):
    table.append(orders("A"), Step("first", 0))
    table.append(orders("B"), Step("first", 0))
    table.append(orders("C"), Step("second", 0))
    assert ids(table) == ["A", "C"]
    assert values(table.rows_of(Step("first", 0)), "order_id") == ["A"]


def test_concurrent_appends_do_not_drop_or_duplicate_rows(spark, table, orders):
    writes = [("A", Step("job", 0)), ("A", Step("job", 0)), ("B", None), ("C", None)]
    run_in_parallel(
        spark, *(lambda w=w: table.append(orders(w[0]), w[1]) for w in writes)
    )
    assert ids(table) == ["A", "B", "C"]


def test_each_version_is_claimed_by_exactly_one_process(tmp_path):
    claim_script = f"""
import sys
from orderlake.storage import _link_new_file
print("ready", flush=True), input()
print(*(n for n in range(1500) if _link_new_file(f"{tmp_path}/{{n}}", sys.argv[1])))
"""
    popen_kwargs = {
        "stdin": subprocess.PIPE,
        "stdout": subprocess.PIPE,
        "cwd": Path(__file__).parents[1],
    }
    command = [sys.executable, "-c", claim_script]
    writers = {
        name: subprocess.Popen([*command, name], **popen_kwargs) for name in "ab"
    }
    for writer in writers.values():
        writer.stdout.readline()
    for writer in writers.values():
        writer.stdin.write(b"\n")
        writer.stdin.flush()
    claims = [
        (n.decode(), name)
        for name, w in writers.items()
        for n in w.communicate()[0].split()
    ]
    assert sorted(claims) == sorted(
        (file.name, file.read_text()) for file in tmp_path.iterdir()
    )
    assert len(claims) == 1500


def test_uncommitted_write_is_not_visible_and_is_listed_as_unused(
    table, orders, stop_before_commit
):
    table.replace(orders("A"))
    stop_before_commit(table)
    with pytest.raises(SimulatedJobFailure):
        table.replace(orders("B"))
    assert ids(table) == ["A"]
    assert not table.unused_folders(timedelta(hours=1))
    (orphan_dir,) = table.unused_folders(timedelta(0))
    assert not any(
        f"file:{folder}".startswith(orphan_dir) for folder in table.folders()
    )


def test_retention_period_starts_when_folder_is_superseded(table, orders):
    table.replace(orders("A"))
    for path in Path(table.path).glob("*/*"):
        os.utime(path, (1e9, 1e9))
    table.replace(orders("B"))
    assert not table.unused_folders(timedelta(hours=1))
    assert len(table.unused_folders(timedelta(0))) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(table, orders):
    table.replace(orders("A"))
    snapshot_df = table.read()
    table.replace(snapshot_df.unionByName(orders("B")))
    assert values(snapshot_df, "order_id") == ["A"]
    assert ids(table) == ["A", "B"]


def test_rewrite_preserves_concurrent_appends(table, orders):
    def filter_with_concurrent_append(df):
        table.append(orders("C"))
        return df.filter("order_id != 'A'")

    table.append(orders("A", "B"))
    table.rewrite(filter_with_concurrent_append)
    assert ids(table) == ["B", "C"]


def test_concurrent_rewrites_of_same_rows_conflict(table, orders):
    table.append(orders("A"))
    with pytest.raises(ConflictError, match="another job"):
        table.rewrite(lambda df: table.rewrite() or df)
    assert ids(table) == ["A"]


def test_small_appends_are_compacted(spark, tmp_path, orders):
    table = staging_table(spark, str(tmp_path))
    table.max_writes = 2
    for step_number, order_id in enumerate("AAB"):
        table.append(orders(order_id), Step("job", step_number))
    assert ids(table) == ["A", "A", "B"]
    assert len(table.folders()) == 1
    assert values(table.rows_of(Step("job", 2)), "order_id") == ["B"]


def test_rewrite_does_not_modify_external_files(table, tmp_path):
    path = write_parquet(
        tmp_path / "old.parquet", [staged("A"), staged("B")], STAGED_ORDER_SCHEMA
    )
    original_bytes = Path(path).read_bytes()
    table.adopt(path).rewrite(lambda df: df.filter("order_id = 'B'"))
    assert ids(table) == ["B"]
    assert Path(path).read_bytes() == original_bytes


def test_compaction_clusters_only_fragmented_partitions(spark, tmp_path):
    table = upload_staging_table(spark, str(tmp_path))
    batches = [
        [staged("A", region="West"), staged("B", updated_at=at(days=1))],
        [staged("C", region="East", order_status="SHIPPED"), staged("D", region=None)],
        [staged("E", region="East"), staged("E", region="East")],
    ]
    for rows in batches:
        table.append(create_df(spark, rows, STAGED_ORDER_SCHEMA))
    (unchanged_dir,) = (
        name for name in table.folders() if name.endswith(str(date(2025, 3, 2)))
    )

    compact_partitions(table)

    assert_same_rows(table.read(), [row for rows in batches for row in rows])
    (compacted_dir,) = set(table.folders()) - {unchanged_dir}
    (file,) = Path(compacted_dir).glob("*.parquet")
    assert pq.read_table(file)["order_id"].to_pylist() == ["D", "E", "E", "C", "A"]


def test_totals_table_sums_upserts_and_drops_zeros_across_compaction(spark, tmp_path):
    schema = nullable_schema(key=STRING, total=LONG)
    table = build_totals_table(spark, str(tmp_path), schema, ["total"])
    table.max_writes = 2
    for key, delta in [("a", 1), (None, 2), ("b", 5), ("a", 3), ("b", -5), (None, 1)]:
        table.upsert(create_df(spark, [{"key": key, "total": delta}] * 2, schema))
    assert values(table.read(), "key", "total") == [(None, 6), ("a", 8)]
    assert len(table.folders()) <= 2
