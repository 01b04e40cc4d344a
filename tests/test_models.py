"""Test that the models outperform simple baselines on holdout data, without data leakage."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderlake.analytics.customers import rfm_measures
from orderlake.models.cancellation import CancellationModel, build_labelled_orders
from orderlake.models.customer_value import forecast_customer_value
from orderlake.models.demand import forecast_daily_orders, estimate_price_elasticity
from orderlake.models.outliers import find_suspicious_orders
from orderlake.models.segments import SegmentModel
from orderlake.queries import predictions
from orderlake.queries.data_folder import DataFolder
from orderlake.schema import PRODUCT_SCHEMA, STAGED_ORDER_SCHEMA
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    group_rows,
    staged,
    stored_rows,
    to_dicts,
    values,
)

AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)
FORECAST_START = date(2025, 9, 20)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.astype(float).rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return x.astype(float).rank().corr(y.astype(float).rank())


def test_segments_have_lower_inertia_than_value_quintiles(spark, sample_dir):
    rows = to_dicts(predictions.customer_segments(spark, sample_dir))
    customers_pdf = pd.DataFrame(rows).sort_values(["lifetime_value", "customer_id"])
    buyer_ids = {sale["customer_id"] for sale in plain.customer_sales(sample_dir)}
    assert sorted(customers_pdf.customer_id) == sorted(buyer_ids)
    features = customers_pdf[
        ["recency_days", "order_count", "lifetime_value"]
    ].to_numpy(float)
    log_features = np.log1p(features.clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [((points - points[labels == n].mean(0)) ** 2).sum(1) for n in range(5)]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[labels, np.arange(len(points))].sum()

    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    assert (compute_squared_distances(segments).argmin(0) == segments).mean() >= 0.95
    assert compute_inertia(segments) <= compute_inertia(
        np.arange(len(points)) * 5 // len(points)
    )


def test_saved_segment_model_assigns_new_customers(spark, tmp_path):
    def create_rfm_df(**totals: int):
        rows = [
            staged(customer_id=customer_id, order_total=Decimal(total))
            for customer_id, total in totals.items()
        ]
        return rfm_measures(create_df(spark, rows, STAGED_ORDER_SCHEMA))

    SegmentModel.fit(create_rfm_df(a=-5, b=0, c=900)).save(spark, str(tmp_path))
    segments_df = SegmentModel.load(spark, str(tmp_path)).assign(
        create_rfm_df(poor=1, rich=5000)
    )
    assert values(segments_df, "customer_id", "segment") == [("poor", 0), ("rich", 1)]


def test_cancellation_risk_outperforms_order_total_baseline(spark, sample_dir):
    orders_pdf = pd.DataFrame(
        order
        for order in plain.merge_orders(plain.read_staged_rows(sample_dir))
        if order["order_id"] is not None and (order["order_date"] or date.min) >= AUGUST
    )
    scored_pdf = pd.DataFrame(
        to_dicts(predictions.cancellation_risk(spark, sample_dir))
    )
    assert sorted(scored_pdf.order_id) == sorted(orders_pdf.order_id)
    assert scored_pdf.risk.between(0, 1).all()
    closed_pdf = scored_pdf.dropna(subset="cancelled").merge(orders_pdf)
    assert (
        len(closed_pdf)
        == orders_pdf.order_status.isin(["CANCELLED", "DELIVERED"]).sum()
    )
    assert (closed_pdf.cancelled == (closed_pdf.order_status == "CANCELLED")).all()
    baseline_auc = area_under_roc(closed_pdf.cancelled, closed_pdf.order_total)
    assert area_under_roc(closed_pdf.cancelled, closed_pdf.risk) >= baseline_auc + 0.02


def test_saved_risk_model_scores_edge_cases_and_reports_metrics(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    orders_df = build_labelled_orders(data.orders(), data.catalog())
    CancellationModel(spark, str(tmp_path)).fit(
        orders_df.where(col("order_date") < AUGUST)
    )

    model = CancellationModel(spark, str(tmp_path))
    scored_pdf = pd.DataFrame(to_dicts(model.score(orders_df)))
    assert len(scored_pdf) == orders_df.count()
    assert scored_pdf.risk.between(0, 1).all()
    closed_pdf = scored_pdf.dropna(subset="cancelled")
    report = model.report(model.score(orders_df))
    assert report == model.reports.read()
    assert report["closed_orders"] == len(closed_pdf)
    expected_auc = area_under_roc(closed_pdf.cancelled, closed_pdf.risk)
    assert report["area_under_roc"] == pytest.approx(expected_auc, abs=0.005)


def test_customer_value_forecast_outperforms_historical_baseline(spark, sample_dir):
    forecast_df = predictions.customer_value_forecast(spark, sample_dir)
    expected = []
    for (customer,), sales in group_rows(
        plain.customer_sales(sample_dir), "customer_id"
    ).items():
        past_totals = [
            sale["order_total"] for sale in sales if sale["order_date"] < AUGUST
        ]
        holdout_totals = [
            s["order_total"] for s in sales if 0 <= (s["order_date"] - AUGUST).days < 90
        ]
        if past_totals:
            expected.append(
                (
                    customer,
                    len(past_totals),
                    sum(past_totals),
                    len(holdout_totals),
                    sum(holdout_totals),
                )
            )
    assert values(forecast_df, *forecast_df.columns[:5]) == sorted(expected)

    pdf = pd.DataFrame(to_dicts(forecast_df))
    has_purchased = pdf.actual_orders > 0
    assert area_under_roc(has_purchased, pdf.buy_probability) > area_under_roc(
        has_purchased, pdf.past_orders
    )
    baseline_correlation = rank_correlation(pdf.past_value, pdf.actual_value)
    assert (
        rank_correlation(pdf.predicted_value, pdf.actual_value) > baseline_correlation
    )


@pytest.mark.parametrize("days", [20, 90])
def test_value_predictions_are_finite_and_have_no_data_leakage(
    spark, awkward_dir, days
):
    orders_df = DataFolder(spark, awkward_dir).orders()
    full_forecast, history_only_forecast = (
        forecast_customer_value(df, SEPTEMBER, days).orderBy("customer_id").toArrow()
        for df in (orders_df, orders_df.where(col("order_date") < SEPTEMBER))
    )
    for column, upper_bound in (("buy_probability", 1), ("predicted_value", 1e30)):
        assert all(
            0 <= value <= upper_bound for value in full_forecast[column].to_pylist()
        )
        assert full_forecast[column].to_pylist() == pytest.approx(
            history_only_forecast[column].to_pylist(), rel=1e-4
        )


def test_daily_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    pdf = pd.DataFrame(to_dicts(predictions.daily_sales_forecast(spark, large_dir)))
    total_abs_error = (pdf.forecast_orders - pdf.actual_orders).abs().sum()
    assert (
        total_abs_error <= 0.9 * (pdf.baseline_orders - pdf.actual_orders).abs().sum()
    )


def test_daily_forecast_covers_regions_with_enough_history_and_has_no_data_leakage(
    spark, data_dir
):
    sales = plain.get_sales(plain.read_staged_rows(data_dir))
    expected = []
    for (region,), rows in group_rows(sales, "region").items():
        daily_counts = Counter(
            (s["order_date"] - FORECAST_START).days for s in rows if s["order_date"]
        )
        if region is not None and sum(day < 0 for day in daily_counts) >= 28:
            baseline = sum(daily_counts[day] for day in range(-28, 0)) / 28
            for day in range(28):
                expected.append(
                    (
                        region,
                        FORECAST_START + timedelta(day),
                        daily_counts[day],
                        baseline,
                    )
                )
    forecast_df = predictions.daily_sales_forecast(spark, data_dir)
    assert expected
    assert values(forecast_df, *forecast_df.columns[:4]) == sorted(expected)

    history_df = (
        DataFolder(spark, data_dir).orders().where(col("order_date") < FORECAST_START)
    )
    assert_same_rows(
        forecast_df.drop("actual_orders"),
        forecast_daily_orders(history_df, FORECAST_START),
    )


def read_purchases(
    data_dir: str,
) -> tuple[dict[str, str], dict[str, set], dict[str, set]]:
    """Return product categories and each customer's train and holdout purchases.

    The holdout period starts on 1 September.
    """
    categories = {
        p["product_id"]: p["category"] for p in stored_rows(data_dir, "product_catalog")
    }
    train, holdout = {}, {}
    for sale in plain.customer_sales(data_dir):
        if sale["product_id"] in categories:
            split = train if sale["order_date"] < SEPTEMBER else holdout
            split.setdefault(sale["customer_id"], set()).add(sale["product_id"])
    return categories, train, holdout


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    categories, train, _ = read_purchases(awkward_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    expected = []
    for customer, products in train.items():
        affinity = Counter(categories[product] for product in products)
        scores = {
            product: buyer_counts[product]
            * (
                affinity[category] / (category_counts[category] or 1)
                + 2 / buyer_counts.total()
            )
            for product, category in categories.items()
            if product not in products
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        expected += [
            {
                "customer_id": customer,
                "position": rank,
                "product_id": item,
                "score": scores[item],
            }
            for rank, item in enumerate(top_products, 1)
        ]
    assert_same_rows(predictions.product_recommendations(spark, awkward_dir), expected)


def test_recommendation_hit_rate_exceeds_bestseller_baseline(spark, sample_dir):
    categories, train, holdout = read_purchases(sample_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        categories, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (c, p)
        for c in train
        for p in [p for p in bestsellers if p not in train[c]][:10]
    ]
    recommendations_df = predictions.product_recommendations(spark, sample_dir)

    def count_customers_with_hit(recommendations: list[tuple[str, str]]) -> int:
        return len(
            {
                customer
                for customer, product in recommendations
                if product in holdout.get(customer, ())
            }
        )

    assert count_customers_with_hit(
        values(recommendations_df, "customer_id", "product_id")
    ) > count_customers_with_hit(baseline)


def test_price_elasticity_is_null_for_uniform_discount(spark):
    prices = {"P1": Decimal("0.30"), "P2": Decimal("19.99"), "P3": Decimal("7.70")}
    catalog = [
        {"product_id": product, "list_price": price}
        for product, price in prices.items()
    ]
    orders = [
        staged(product_id=product, unit_price=price * Decimal("0.7"), quantity=n)
        for n, (product, price) in enumerate(prices.items(), 1)
    ]
    elasticity_df = estimate_price_elasticity(
        create_df(spark, orders, STAGED_ORDER_SCHEMA),
        create_df(spark, catalog, PRODUCT_SCHEMA),
    )
    assert values(elasticity_df, *elasticity_df.columns) == [
        (None, 3, None, None, None)
    ]


def test_flags_data_entry_errors_but_not_bulk_buyers(spark):
    normal_orders = [
        staged(
            f"U{n}",
            customer_id=f"C{n % 20}",
            quantity=1 + n % 3,
            unit_price=Decimal(8 + n % 3),
        )
        for n in range(200)
    ]
    bulk_orders = [
        staged(f"B{n}", customer_id="BULK", quantity=40 + n) for n in range(8)
    ]
    outliers = [
        staged("bulk by mistake", quantity=40),
        staged("free", unit_price=Decimal(0), product_id=None, customer_id=None),
        staged("lost point", unit_price=Decimal(999)),
        staged("rare and cheap", product_id="RARE", unit_price=Decimal(5)),
    ]
    catalog_df = create_df(
        spark, [{"product_id": "RARE", "list_price": Decimal(50)}], PRODUCT_SCHEMA
    )
    flagged_df = find_suspicious_orders(
        create_df(spark, normal_orders + bulk_orders + outliers, STAGED_ORDER_SCHEMA),
        catalog_df,
    )
    assert values(flagged_df, "order_id", "reasons") == [
        ("bulk by mistake", "quantity_too_high"),
        ("free", "nonpositive_price"),
        ("lost point", "price_too_high"),
        ("rare and cheap", "price_too_low"),
    ]


def test_flags_order_bursts_and_price_outliers_for_unknown_products(spark):
    def make_orders(customer: str, minute_offsets) -> list[dict]:
        return [
            staged(customer, customer_id=customer, updated_at=at(minutes=n))
            for n in minute_offsets
        ]

    rows = make_orders("HOUSEHOLD", range(30)) + make_orders(
        "SHARED", [*range(20)] * 50
    )
    rows += make_orders("BOT", [0] * 500)
    rows += [
        staged(str(p), product_id=p, unit_price=Decimal(99_999_999))
        for p in (None, "NEW")
    ]
    flagged_df = find_suspicious_orders(
        create_df(spark, rows, STAGED_ORDER_SCHEMA),
        create_df(spark, [], PRODUCT_SCHEMA),
    )
    assert values(flagged_df, "order_id", "reasons") == [
        *[("BOT", "too_many_orders")] * 500,
        ("NEW", "price_too_high"),
        ("None", "price_too_high"),
    ]


def test_suspicious_order_rate_is_low_on_sample_data(spark, sample_dir):
    scores = values(predictions.suspicious_orders(spark, sample_dir), "score")
    assert (
        0
        < len(scores)
        < 0.02 * len(plain.merge_orders(plain.read_staged_rows(sample_dir)))
    )
    assert all(4 <= score < math.inf for score in scores)
