"""Test reports with no SQL reference: estimates against error bounds, the rest by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations

from orderlake.analytics import activity, baskets, sales
from orderlake.queries import audits, reports
from orderlake.schema import PRODUCT_SCHEMA, STAGED_ORDER_SCHEMA
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    create_df,
    group_rows,
    staged,
    stored_rows,
    to_dicts,
    values,
)


def read_baskets(data_dir: str) -> list[set[str]]:
    product_sales = (
        sale for sale in plain.customer_sales(data_dir) if sale["product_id"]
    )
    daily_groups = group_rows(product_sales, "customer_id", "order_date").values()
    return [{sale["product_id"] for sale in group} for group in daily_groups]


def assert_near_quantile(estimate, population: list, quantile: float) -> None:
    sorted_values = sorted(population)
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (quantile + 0.01) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - 0.01) * len(
        sorted_values
    )


def test_products_bought_together(spark, data_dir):
    all_baskets = read_baskets(data_dir)
    item_counts = Counter(item for basket in all_baskets for item in basket)
    pair_counts = Counter(
        pair for basket in all_baskets for pair in permutations(basket, 2)
    )
    ranks, expected = Counter(), []
    for (item, other_item), pair_count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if pair_count >= 2 and ranks[item] <= 5:
            confidence = pair_count / item_counts[item]
            expected.append(
                {
                    "product_id": item,
                    "position": ranks[item],
                    "other_id": other_item,
                    "together": pair_count,
                    "confidence": confidence,
                    "lift": confidence * len(all_baskets) / item_counts[other_item],
                }
            )
    assert expected
    assert_same_rows(reports.products_bought_together(spark, data_dir), expected)


def test_frequent_product_sets(spark, data_dir):
    all_baskets = read_baskets(data_dir)

    def iter_frequent_supersets(items: list[str], candidate_baskets: list[set[str]]):
        for item in {
            item
            for basket in candidate_baskets
            for item in basket
            if [item] > items[-1:]
        }:
            matching_baskets = [
                basket for basket in candidate_baskets if item in basket
            ]
            if len(matching_baskets) >= max(3, len(all_baskets) / 1000):
                yield [*items, item], len(matching_baskets)
                yield from iter_frequent_supersets([*items, item], matching_baskets)

    expected = [
        {
            "products": "|".join(items),
            "set_size": len(items),
            "baskets": count,
            "support": count / len(all_baskets),
        }
        for items, count in iter_frequent_supersets([], all_baskets)
        if len(items) > 1
    ]
    assert expected
    assert_same_rows(reports.frequent_product_sets(spark, data_dir), expected)


def test_frequent_itemsets_with_baskets_containing_entire_catalog(spark):
    products = [f"P{n:04}" for n in range(1500)]
    purchases = {"guest": products, "reseller": products, "few": products[:3]}
    purchases |= {f"fan of {product}": [product] for product in products}
    rows = [
        staged(customer_id=customer, product_id=p)
        for customer in purchases
        for p in purchases[customer]
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        create_df(spark, rows, STAGED_ORDER_SCHEMA)
    )
    assert values(itemsets_df, "products") == [
        "P0000|P0001",
        "P0000|P0001|P0002",
        "P0000|P0002",
        "P0001|P0002",
    ]


def test_frequent_itemsets_covering_every_product_in_large_basket(spark):
    products = [f"P{n:04}" for n in range(1176)]
    rows = [staged(customer_id="guest", product_id=product) for product in products]
    for n, product in enumerate(products):
        rows += [
            staged(customer_id=f"{n // 4} {buyer_index}", product_id=product)
            for buyer_index in range(3)
        ]
    itemsets_df = baskets.find_frequent_itemsets(
        create_df(spark, rows, STAGED_ORDER_SCHEMA)
    )
    assert values(itemsets_df, "baskets") == [4] * 3234


def test_single_large_basket_has_no_frequent_itemsets(spark):
    rows = [staged(product_id=f"P{n}") for n in range(60)]
    assert baskets.find_frequent_itemsets(
        create_df(spark, rows, STAGED_ORDER_SCHEMA)
    ).isEmpty()


def resolve_identities(data_dir: str) -> dict[str, set[str]]:
    customer_rows = [
        row for row in plain.read_staged_rows(data_dir) if row["customer_id"]
    ]
    groups = {row["customer_id"]: {row["customer_id"]} for row in customer_rows}
    for versions in group_rows(
        (row for row in customer_rows if row["order_id"]), "order_id"
    ).values():
        merged_group = set().union(*(groups[row["customer_id"]] for row in versions))
        groups.update(dict.fromkeys(merged_group, merged_group))
    return groups


def test_customer_identity_groups(spark, data_dir):
    expected = (
        {"customer_id": customer, "group_id": min(group), "group_size": len(group)}
        for customer, group in resolve_identities(data_dir).items()
    )
    assert_same_rows(reports.customer_identity_groups(spark, data_dir), expected)


def test_identity_lifetime_value(spark, data_dir):
    groups = resolve_identities(data_dir)
    resolved_sales = (
        sale | {"group_id": min(groups[sale["customer_id"]])}
        for sale in plain.get_sales(plain.read_staged_rows(data_dir))
        if sale["customer_id"]
    )
    expected = []
    for (group_id,), rows in group_rows(resolved_sales, "group_id").items():
        dates = [row["order_date"] for row in rows if row["order_date"]] or [None]
        id_count = len(group_rows(rows, "customer_id"))
        lifetime_value = sum(row["order_total"] for row in rows)
        expected.append(
            (group_id, id_count, len(rows), lifetime_value, min(dates), max(dates))
        )
    actual_df = reports.identity_lifetime_value(spark, data_dir)
    assert values(actual_df, *actual_df.columns) == sorted(expected)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    daily_sales = group_rows(plain.customer_sales(data_dir), "region", "order_date")
    estimates = to_dicts(reports.approx_active_customers(spark, data_dir))
    assert group_rows(estimates, "region", "order_date").keys() == daily_sales.keys()
    for row in estimates:
        assert row["order_count"] == len(daily_sales[row["region"], row["order_date"]])
        for window_days in (1, 7, 30):
            keys = (
                (row["region"], row["order_date"] - timedelta(offset))
                for offset in range(window_days)
            )
            exact_count = len(
                {
                    sale["customer_id"]
                    for key in keys
                    for sale in daily_sales.get(key, [])
                }
            )
            assert abs(row[f"customers_{window_days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    orders_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS customer_id",
        "date '2025-03-01' + int(id / 75000) AS order_date",
        "'North' AS region",
        "'PLACED' AS order_status",
    )
    sketches_df = activity.build_daily_sketches(orders_df)
    assert max(map(len, values(sketches_df, "buyers"))) < 17_000
    counts_df = activity.count_active_customers_between(
        sketches_df, date(2025, 3, 2), date(2025, 3, 3)
    )
    assert abs(values(counts_df, "customers")[0] - 100_000) < 3_000


def test_order_value_quantiles(spark, data_dir):
    categories = {
        p["product_id"]: p["category"] for p in stored_rows(data_dir, "product_catalog")
    }
    groups: dict[tuple, list] = {}
    for sale in plain.get_sales(plain.read_staged_rows(data_dir)):
        month = sale["order_date"] and sale["order_date"].replace(day=1)
        category = categories.get(sale["product_id"])
        groups.setdefault((category, month), []).append(sale["order_total"])
    for row in to_dicts(reports.approx_order_value_quantiles(spark, data_dir)):
        totals = groups.pop((row["category"], row["order_month"]))
        assert row["order_count"] == len(totals)
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}"], totals, percentile / 100)
    assert not groups


def test_quantile_preserves_decimal_precision_of_large_total(spark):
    total = Decimal("9999999999999999.97")
    orders_df = create_df(spark, [staged(order_total=total)], STAGED_ORDER_SCHEMA)
    assert values(
        sales.order_value_quantiles(orders_df, create_df(spark, [], PRODUCT_SCHEMA)),
        "p50",
    ) == [total]


def test_ingest_lag(spark, data_dir):
    groups: dict[tuple, list] = {}
    for row in plain.read_staged_rows(data_dir):
        if row["updated_at"]:
            lag = (row["ingested_at"] - row["updated_at"]) // timedelta(seconds=1)
            groups.setdefault((row["source"], row["ingested_at"].date()), []).append(
                lag
            )
    for row in to_dicts(audits.approx_ingest_lag(spark, data_dir)):
        lags = groups.pop((row["lane"], row["ingest_date"]))
        assert row["row_count"] == len(lags)
        assert row["late_rows"] == sum(lag > 3600 for lag in lags)
        assert row["max_lag"] == max(lags)
        for percentile in (50, 95, 99):
            assert_near_quantile(row[f"p{percentile}_lag"], lags, percentile / 100)
    assert not groups
