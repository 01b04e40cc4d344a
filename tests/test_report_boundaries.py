"""Boundary tests for reports and audits, using synthetic rows and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from orderlake.queries import audits, reports
from orderlake.queries.data_folder import STAGED_TABLES
from orderlake.schema import STAGED_ORDER_SCHEMA
from tests.support.rows import at, staged, values, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Write each row to the staging table for its ``source``, then run a query."""

    def run_query(query, rows: list[dict], *columns: str) -> list:
        for source, table in STAGED_TABLES.items():
            source_rows = [row for row in rows if row["source"] == source]
            write_parquet(
                tmp_path / f"{table}.parquet", source_rows, STAGED_ORDER_SCHEMA
            )
        result_df = query(spark, str(tmp_path))
        return values(result_df, *(columns or result_df.columns))

    return run_query


def make_staged_event(
    order_id: str, status: str = "PLACED", total: str = "10", **time_offset: float
) -> dict:
    return staged(
        order_id,
        order_status=status,
        order_total=Decimal(total),
        updated_at=at(**time_offset),
    )


def test_backlog_counts_order_until_day_before_it_closes(run):
    rows = [
        *(
            make_staged_event("same day"),
            make_staged_event("same day", "SHIPPED", hours=23.9),
        ),
        *(
            make_staged_event("overnight", total="5", hours=23.9),
            make_staged_event("overnight", "CANCELLED", days=1),
        ),
        *(
            make_staged_event("never", total="7"),
            make_staged_event("never", total="99", days=1),
        ),
        make_staged_event("unplaced", "DELIVERED", days=2),
    ]
    assert run(reports.open_order_backlog, rows) == [
        (date(2025, 3, 1), "North", 2, 12, 0),
        (date(2025, 3, 2), "North", 1, 7, 1),
        (date(2025, 3, 3), "North", 1, 7, 2),
    ]


def test_month_end_cutoff_includes_last_microsecond_and_excludes_next_month(run):
    rows = [
        make_staged_event("A"),
        make_staged_event("A", "CANCELLED") | {"ingested_at": at(days=31)},
        make_staged_event("B", total="3")
        | {"ingested_at": at(days=31, microseconds=-1)},
    ]
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    expected = [(march, march, 2, 2, 13), (april, march, 1, 1, 3)]
    assert run(reports.sales_as_of_month_ends, rows) == expected


def test_anomaly_requires_more_than_five_deviations_from_median(run):
    rows = [
        make_staged_event(f"{region}{week}", total=total, weeks=week)
        | {"region": region}
        for region, last_total in [("at", "16"), ("beyond", "16.01")]
        for week, total in enumerate(["10", "12"] * 4 + [last_total])
    ]
    expected = [("beyond", date(2025, 4, 26), Decimal("16.01"), 11, 1)]
    assert run(reports.daily_sales_anomalies, rows) == expected


def test_tied_customers_get_equal_rfm_scores(run):
    customers = [
        ("a", 0, "1"),
        ("b", 1, "5"),
        ("c", 2, "5"),
        ("d", 3, "5"),
        ("e", 3, "9"),
    ]
    rows = [
        make_staged_event(c, total=total, days=day) | {"customer_id": c}
        for c, day, total in customers
    ]
    columns = (
        "customer_id",
        "recency_days",
        "recency_score",
        "frequency_score",
        "value_score",
    )
    assert run(reports.customer_rfm_scores, rows, *columns) == [
        ("a", 3, 1, 1, 1),
        ("b", 2, 2, 1, 2),
        ("c", 1, 3, 1, 2),
        ("d", 0, 4, 1, 2),
        ("e", 0, 4, 1, 5),
    ]


def test_status_history_allows_recurring_status_and_breaks_ties_by_ingest_time(run):
    rows = [
        make_staged_event("A"),
        make_staged_event("A", hours=1),
        make_staged_event("A", "SHIPPED", hours=2),
        make_staged_event("A", hours=3),
    ]
    rows.append(
        make_staged_event("A", "CANCELLED", hours=2) | {"ingested_at": at(days=1)}
    )
    assert run(reports.order_status_history, rows) == [
        ("A", 1, "PLACED", at(), at(hours=2)),
        ("A", 2, "CANCELLED", at(hours=2), at(hours=3)),
        ("A", 3, "PLACED", at(hours=3), None),
    ]


def test_abc_class_ends_at_exact_cumulative_share_threshold(run):
    revenues = {"a": "80", "b": "15", "c": "5", "d": "0", "e": "-20"}
    rows = [
        make_staged_event(product_id, total=total) | {"product_id": product_id}
        for product_id, total in revenues.items()
    ]
    columns = "product_id", "cumulative_share", "abc_class"
    assert run(reports.product_abc_classes, rows, *columns) == [
        ("a", 0.8, "A"),
        ("b", 0.95, "B"),
        ("c", 1.0, "C"),
        ("d", None, "C"),
        ("e", None, "C"),
    ]


def test_six_hour_gap_is_not_an_outage_and_catch_up_window_is_under_one_hour(run):
    rows = [
        make_staged_event("A"),
        make_staged_event("B", hours=6),
        make_staged_event("C", hours=13),
        make_staged_event("D", hours=14),
    ]
    rows += [
        make_staged_event("E", hours=hours) | {"ingested_at": at(hours=13.5)}
        for hours in (6, 7)
    ]
    assert run(audits.ingest_outages, rows) == [
        ("streaming", at(hours=6), at(hours=13), 7.0, 3, 1)
    ]


def test_stale_winner_audit_reports_only_status_mismatches(run):
    snapshot_fields = {"source": "batch", "ingested_at": at(days=9)}
    rows = [
        make_staged_event("A") | snapshot_fields,
        make_staged_event("A", "CANCELLED", days=1),
    ]
    rows += [
        make_staged_event("B") | snapshot_fields,
        make_staged_event("B", total="99", days=1),
    ]
    expected = [
        ("A", "batch", "PLACED", at(), "streaming", "CANCELLED", at(days=1), 10)
    ]
    assert run(audits.stale_winner_audit, rows) == expected
