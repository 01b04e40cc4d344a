"""Data quality audits for the staging tables, covering issues that the merge would mask."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StructField

from orderlake.functions.rules import to_amount, strip_blanks
from orderlake.functions.times import (
    HOUR,
    SECOND,
    elapsed_micros,
    floor_div,
    period_index,
    utc_date,
)
from orderlake.operators.joins import isin_bulk, lookup_join
from orderlake.schema import (
    DATE,
    TIMESTAMP,
    LONG,
    RECORD_COLUMNS,
    STAGED_ORDER_SCHEMA,
    STRING,
)
from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.merge import Lanes, union_sources, with_lane

ID_COLUMNS = ("order_id", "customer_id", "product_id")

# Limits the rank error of an approximate quantile to 0.1% of the group size.
QUANTILE_ACCURACY = 1000


def count_duplicate_rows(lanes: Lanes) -> DataFrame:
    """Count total rows and duplicates of previously loaded records, per lane and ingest date."""
    rows = with_lane(lanes)
    originals = rows.groupBy("lane", *RECORD_COLUMNS).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    # Count every row as a duplicate, then subtract each first occurrence from its ingest date.
    sign = col("sign")
    return (
        union_sources(
            rows.withColumn("sign", lit(1)), originals.withColumn("sign", lit(-1))
        )
        .groupBy("lane", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count_if(sign > 0).alias("row_count"),
            F.sum(sign).alias("repeats"),
            to_amount(F.sum(sign * col("order_total"))).alias("repeated_total"),
        )
    )


def find_ingest_outages(lanes: Lanes, threshold_hours: int = 6) -> DataFrame:
    """Find ingestion gaps per lane and count the catch-up rows loaded in the hour after each.

    Gaps are detected from the first and last load of each hour, so only the hourly aggregates
    need sorting.
    """
    if threshold_hours < 1:
        raise ValueError(
            "outages are found between hours, so they must be longer than one"
        )
    rows = with_lane(lanes).withColumn("hour", period_index("ingested_at", HOUR))
    hourly_loads = rows.groupBy("lane", "hour").agg(
        F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last_load")
    )
    gap_start = F.lag("last_load").over(Window.partitionBy("lane").orderBy("hour"))
    gaps = checkpoint_to_storage(
        hourly_loads.withColumn("gap_start", gap_start)
        .filter(elapsed_micros("gap_start", "gap_end") > threshold_hours * HOUR)
        .withColumn("hour", explode(array("hour", col("hour") + 1)))
    )
    is_delayed = (col("gap_start") < col("updated_at")) & (
        col("updated_at") < col("gap_end")
    )
    return (
        lookup_join(rows, gaps, ["lane", "hour"])
        .filter(elapsed_micros("gap_end", "ingested_at").between(0, HOUR - 1))
        .groupBy("lane", "gap_start", "gap_end")
        .agg(
            (elapsed_micros("gap_start", "gap_end") / HOUR).alias("gap_hours"),
            count("*").alias("catch_up_rows"),
            count_if(is_delayed).alias("delayed_rows"),
        )
    )


def ingest_lag(lanes: Lanes, late_after_seconds: int = 3600) -> DataFrame:
    """Summarize ingestion lag in seconds per lane and ingest date. Quantiles are approximate."""
    lag = floor_div(elapsed_micros("updated_at", "ingested_at"), SECOND)
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_lane(lanes)
        .filter(col("updated_at").isNotNull())
        .withColumn("lag", lag)
        .groupBy("lane", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag"),
            *(quantiles[i].alias(f"p{p}_lag") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(
    staged: DataFrame, min_share: float = 0.002, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the ids that account for at least ``min_share`` of the rows.

    A fixed-size frequent-items sketch selects the candidates, with no false negatives.
    Only those candidates are then counted.
    """
    hashes = staged.select(*(xxhash64(name).alias(name) for name in columns))
    candidates = hashes.freqItems(list(columns), min_share / 2).first()
    unpivoted = staged.unpivot([], list(columns), "column_name", "id_value")
    is_candidate = isin_bulk(
        "hash", {value for values in candidates for value in values}
    )
    counts = (
        unpivoted.withColumn("hash", xxhash64("id_value"))
        .groupBy("column_name", when(is_candidate, col("id_value")).alias("id_value"))
        .agg(count("*").alias("estimated_rows"))
    )
    total = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("total_rows", total).filter(
        col("id_value").isNotNull()
        & (col("estimated_rows") / col("total_rows") >= min_share)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, exact cardinality and skew per column, plus blanks and length for strings.

    All staging columns are counted in one scan and one shuffle of their distinct values.
    """
    value_counts = union_sources(
        *(_value_counts(name, df) for name, df in tables.items())
    )
    row_count, text = col("rows"), col("text")
    is_null = text.isNull() & col("number").isNull()
    is_string = lit([field.dataType == STRING for field in STAGED_ORDER_SCHEMA])[
        col("column_no")
    ]
    blank_count = F.sum(when(strip_blanks(text) == "", row_count).otherwise(0))
    return (
        value_counts.groupBy("table_name", "column_no")
        .agg(
            lit(STAGED_ORDER_SCHEMA.names)[col("column_no")].alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(row_count)).alias("top_count"),
            when(is_string, blank_count).alias("blank_count"),
            F.max(length(text)).alias("max_length"),
        )
        .drop("column_no")
    )


def _value_counts(table_name: str, staged: DataFrame) -> DataFrame:
    """Count each value per column, adding zero-count rows so that empty columns still appear."""
    encoded_values = array(
        *(_encode_column_value(i, field) for i, field in enumerate(STAGED_ORDER_SCHEMA))
    )
    counts = (
        staged.select(inline(encoded_values))
        .groupBy("column_no", "text", "number")
        .count()
    )
    zero_counts = staged.sparkSession.range(
        0, len(STAGED_ORDER_SCHEMA), numPartitions=1
    ).selectExpr("int(id) AS column_no", "0L AS count")
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumnRenamed("count", "rows")
        .withColumn("table_name", lit(table_name))
    )


def _encode_column_value(column_index: int, field: StructField) -> Column:
    """Losslessly encode a value as a string or bigint so that all columns share one struct type."""
    text, number = "string(NULL)", "bigint(NULL)"
    if field.dataType == STRING:
        text = field.name
    elif isinstance(field.dataType, DecimalType):
        number = f"bigint({field.name} * {10**field.dataType.scale})"
    else:
        sql_function = {TIMESTAMP: "unix_micros", DATE: "unix_date", LONG: ""}[
            field.dataType
        ]
        number = f"bigint({sql_function}({field.name}))"
    return expr(
        f"struct({column_index} AS column_no, {text} AS text, {number} AS number)"
    )
