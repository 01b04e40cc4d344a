"""Checks on the order database extract before it overwrites batch staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    when,
)

from orderlake.functions.rules import all_matching_rules, to_amount, first_matching_rule
from orderlake.lanes.snapshot import stage_snapshot
from orderlake.schema import SOURCE_COLUMNS, STATUSES

# Maximum length of each string column, as declared by the source table.
MAX_LENGTHS = {
    "order_id": 36,
    "customer_id": 36,
    "product_id": 36,
    "order_status": 20,
    "region": 20,
}

_COMPARED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_status",
    "region",
    "created_at",
    "updated_at",
)


def check_constraints(extract: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint. A null violates only its NOT NULL constraint."""
    violations = {
        **{f"not_null_{name}": col(name).isNull() for name in SOURCE_COLUMNS},
        **{
            f"length_{name}": length(name) > limit
            for name, limit in MAX_LENGTHS.items()
        },
        "positive_quantity": col("quantity") <= 0,
        "nonnegative_price": col("unit_price") < 0,
        "known_status": ~col("order_status").isin(*STATUSES),
    }
    violation_counts = extract.agg(
        *(count_if(condition).alias(rule) for rule, condition in violations.items())
    )
    # Aggregate separately so that only ids are shuffled, not a set of counters for every id.
    uniqueness = extract.agg(
        lit("unique_order_id"), count("order_id") - count_distinct("order_id")
    )
    return violation_counts.unpivot(
        [], list(violations), "rule", "violation_count"
    ).union(uniqueness)


def diff_snapshot(extract: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the orders that loading ``extract`` would add, change or remove in ``staged``."""
    state = struct(*_COMPARED_COLUMNS, "order_total")
    old, new = col("old"), col("new")
    joined = staged.select("order_id", state.alias("old")).join(
        stage_snapshot(extract).select("order_id", state.alias("new")),
        "order_id",
        "full",
    )
    changed_columns = all_matching_rules(
        {name: ~old[name].eqNullSafe(new[name]) for name in _COMPARED_COLUMNS}
    )
    change_types = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": col("differing") != "",
    }
    return (
        joined.withColumn("differing", changed_columns)
        .withColumn("change", first_matching_rule(change_types))
        .filter(col("change").isNotNull())
        .select(
            "order_id",
            "change",
            when(col("change") == "changed", col("differing")).alias("changed_columns"),
            old["order_status"].alias("old_status"),
            new["order_status"].alias("new_status"),
            to_amount(
                to_amount(new["order_total"]) - to_amount(old["order_total"])
            ).alias("total_change"),
        )
    )
