"""Check that every query runs on empty tables and that only fixed-size reports return rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from orderlake import queries

FIXED_ROW_COUNTS = {
    "check_source_constraints": 18,
    "check_warehouse_release": 14,
    "erase_customers": 12,
    "lane_row_reconciliation": 3,
    "publish_sql_catalog": 92,
    "refresh_warehouse": 8,
    "run_platform_continuously": 8,
    "source_row_counts": 3,
    "staging_column_profile": 39,
}


def test_all_queries_on_empty_tables(spark, awkward_dir, tmp_path):
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), tmp_path / table_path.name
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, str(tmp_path)).count(), query)
            for name, query in queries.discover_queries().items()
        }
    results = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: result for name, result in results.items() if result
    } == FIXED_ROW_COUNTS
