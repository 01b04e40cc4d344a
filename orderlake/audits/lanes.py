"""Reconciliation across ingestion lanes. Orders can be matched only if they have an id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from orderlake.functions.rules import (
    all_matching_rules,
    to_amount,
    is_non_empty,
    is_sale,
)
from orderlake.lanes.events import is_valid, judge_events
from orderlake.lanes.snapshot import is_loadable, stage_snapshot
from orderlake.lanes.uploads import validate_files
from orderlake.schema import BATCH, STREAMING, UPLOAD
from orderlake.warehouse.merge import (
    INGEST_ORDERING,
    UPDATE_ORDERING,
    Lanes,
    union_sources,
    with_lane,
)

_RECONCILIATION_COLUMNS = ("received", "passed", "staged", "total")
_COMPARED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_status",
    "region",
)
_LANE_PRESENCE_FLAGS = {
    "in_batch": BATCH,
    "in_streaming": STREAMING,
    "in_uploads": UPLOAD,
}


def reconcile_row_counts(
    extract: DataFrame, messages: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Count each lane's raw records as rejected, superseded by a later version, or staged."""
    extract_stats = extract.agg(count("*"), count_if(is_loadable()), lit(0), lit(0))
    snapshot_stats = stage_snapshot(extract).agg(
        lit(0), lit(0), count("*"), F.sum("order_total")
    )
    valid_count = count_if(is_valid())
    valid_total = F.sum(when(is_valid(), col("order_total")))
    event_stats = judge_events(messages).agg(
        count("*"), valid_count, valid_count, valid_total
    )
    loaded_count = F.sum("rows_loaded")
    file_stats = validate_files(uploads).agg(
        F.sum("records"), loaded_count, loaded_count, F.sum("loaded_total")
    )

    stats = [
        (BATCH, extract_stats),
        (BATCH, snapshot_stats),
        (STREAMING, event_stats),
        (UPLOAD, file_stats),
    ]
    lane_stats = (
        df.toDF(*_RECONCILIATION_COLUMNS).withColumn("lane", lit(lane))
        for lane, df in stats
    )
    received, passed, staged, total = (
        zeroifnull(F.sum(name)) for name in _RECONCILIATION_COLUMNS
    )
    return (
        union_sources(*lane_stats)
        .groupBy("lane")
        .agg(
            received.alias("received"),
            (received - passed).alias("refused"),
            (passed - staged).alias("superseded"),
            staged.alias("staged"),
            to_amount(total).alias("staged_total"),
        )
    )


def lane_overlap(lanes: Lanes) -> DataFrame:
    """Count orders by the combination of lanes they appear in and the source the merge selects."""
    orders = _aggregate_by_order(
        lanes,
        _max_row_by(INGEST_ORDERING).alias("winner"),
        count("*").alias("rows"),
        *(
            bool_or(col("lane") == lane).alias(name)
            for name, lane in _LANE_PRESENCE_FLAGS.items()
        ),
    )
    return orders.groupBy(
        *_LANE_PRESENCE_FLAGS, col("winner.source").alias("winning_source")
    ).agg(
        count("*").alias("orders"),
        F.sum("rows").alias("staged_rows"),
        F.sum("winner.order_total").alias("amount"),
    )


def find_lane_conflicts(lanes: Lanes) -> DataFrame:
    """Find orders whose last ingested rows differ across lanes, and list the conflicting columns."""
    latest_rows = (
        _max_row_by(INGEST_ORDERING, among=col("lane") == lane) for lane in lanes
    )
    lane_rows = col("views")
    conflict_rules = {
        name: size(array_distinct(lane_rows[name])) > 1 for name in _COMPARED_COLUMNS
    }
    return (
        _aggregate_by_order(lanes, array_compact(array(*latest_rows)).alias("views"))
        .filter(size(lane_rows) > 1)
        .select(
            "order_id",
            size(lane_rows).alias("lanes"),
            all_matching_rules(conflict_rules).alias("differing"),
            array_min(lane_rows["order_total"]).alias("min_total"),
            array_max(lane_rows["order_total"]).alias("max_total"),
        )
        .filter(col("differing") != "")
    )


def find_stale_overwrites(lanes: Lanes) -> DataFrame:
    """Find orders whose last ingested row and last updated row have different statuses.

    Each snapshot gives all its rows a new ingestion timestamp, so it can overwrite a newer event.
    ``revenue_error`` is the amount by which the sales tables overstate the order as a result.
    """
    last_ingested = col("kept")
    last_updated = col("newest")
    output_fields = {
        "source": "source",
        "status": "order_status",
        "updated_at": "updated_at",
    }

    def get_revenue(row: Column) -> Column:
        return to_amount(when(is_sale(row["order_status"]), row["order_total"]))

    return (
        _aggregate_by_order(
            lanes,
            _max_row_by(INGEST_ORDERING).alias("kept"),
            _max_row_by(UPDATE_ORDERING).alias("newest"),
        )
        .filter(~last_ingested["order_status"].eqNullSafe(last_updated["order_status"]))
        .select(
            "order_id",
            *(
                last_ingested[name].alias(f"kept_{suffix}")
                for suffix, name in output_fields.items()
            ),
            *(
                last_updated[name].alias(f"newest_{suffix}")
                for suffix, name in output_fields.items()
            ),
            to_amount(get_revenue(last_ingested) - get_revenue(last_updated)).alias(
                "revenue_error"
            ),
        )
    )


def _aggregate_by_order(lanes: Lanes, *aggregates: Column) -> DataFrame:
    return (
        with_lane(lanes)
        .filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(*aggregates)
    )


def _max_row_by(sort_keys: Sequence[str], among: Column | None = None) -> Column:
    row = struct(*sort_keys)
    return F.max(row if among is None else when(among, row))
