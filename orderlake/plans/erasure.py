"""Processing of customer data erasure requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_replace

from orderlake.functions.rules import is_non_empty
from orderlake.operators.joins import lookup_join
from orderlake.plans.platform import Platform
from orderlake.plans.refresh import refresh_warehouse
from orderlake.schema import STRING, nullable_schema
from orderlake.session import run_in_parallel, checkpoint_to_storage
from orderlake.sinks.serving import with_row_key
from orderlake.sinks.tables import FOLDER_COLUMN, Table, get_source_folders
from orderlake.warehouse.merge import union_sources


def get_customers_to_erase(requests: DataFrame) -> DataFrame:
    """Return each distinct, non-empty ``customer_id`` in ``requests``, without normalizing it."""
    return requests.filter(is_non_empty("customer_id")).select("customer_id").distinct()


def erase_customers(requests: DataFrame, catalog: DataFrame, platform: Platform) -> int:
    """Delete the customers' orders from staging, serving and the warehouse.

    Every version of an affected order is deleted, even under another customer, so it cannot
    reappear. The order ids are journaled first, because a rerun after an interruption could no
    longer find them all. Earlier table versions become unreadable, and ``Platform.leftovers``
    lists their files. Returns the new warehouse release number.
    """
    staging = platform.staging
    serving = platform.serving
    customers = checkpoint_to_storage(get_customers_to_erase(requests))
    journal = Table(
        platform.spark,
        f"{platform.root}/erasure/orders",
        nullable_schema(order_id=STRING),
    )
    staged = union_sources(*(table.read_with_folders() for table in staging))
    customer_orders = checkpoint_to_storage(
        lookup_join(staged, customers, ["customer_id"], "semi")[
            "order_id", FOLDER_COLUMN
        ]
    )
    journal.append(
        customer_orders.filter(is_non_empty("order_id"))
        .select("order_id")
        .subtract(journal.read())
    )
    flag_for_deletion = partial(_marked, customer_id=customers, order_id=journal.read())

    if serving:
        erased_events = with_row_key(
            flag_for_deletion(staging.streaming.read()).filter("doomed")
        )
        row_keys = checkpoint_to_storage(erased_events.select("row_key").distinct())
        serving.table.delete(partial(_marked, row_key=row_keys))
        customer_id = regexp_replace("row_key", r"#[^#]*\z", "")
        serving.table.delete(
            lambda rows: flag_for_deletion(rows.withColumn("customer_id", customer_id))
        )
    affected_folders = get_source_folders(customer_orders)
    run_in_parallel(
        platform.spark,
        *(
            partial(table.delete, flag_for_deletion, losing=affected_folders)
            for table in staging
        ),
    )
    if serving:
        serving.backfill(staging.streaming.read())
        serving.table.close_history()
    release = refresh_warehouse(staging.read(), catalog, platform.warehouse)
    for table in (*staging, *platform.warehouse.tables.values()):
        table.close_history()
    return release


def _marked(rows: DataFrame, **keys_by_column: DataFrame) -> DataFrame:
    """Add the deletion flag ``doomed``, true where any named column matches one of its keys.

    Each DataFrame in ``keys_by_column`` must hold distinct values.
    """
    for column, keys_df in keys_by_column.items():
        rows = lookup_join(
            rows, keys_df.withColumn(f"_{column}", lit(True)), [column], "left"
        )
    flags = [f"_{column}" for column in keys_by_column]
    return rows.withColumn("doomed", coalesce(*flags, lit(False))).drop(*flags)
