"""Upload lane: parse and validate uploaded CSV files and stage their records as orders.

A file is accepted or rejected as a whole, but its records are split into chunks and validated in
parallel. Only each task's first errors are shuffled to determine the file's verdict.

A bucket may return a file in parts. Each part starts with the file's header and carries the file's
``size_bytes`` and ``records_before``, the number of data records in earlier parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    length,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from orderlake.functions.coercion import (
    order_date,
    order_total,
    parse_integer,
    parse_iso_timestamp,
    parse_price,
)
from orderlake.functions.csv_text import (
    parse_header,
    last_column_index,
    split_fields,
    split_records,
    unquote,
)
from orderlake.functions.json_text import decode_utf8
from orderlake.functions.rules import (
    to_amount,
    first_matching_rule,
    is_valid_status,
    is_positive_quantity,
)
from orderlake.functions.times import add_micros
from orderlake.lanes.staging import conform_orders, load_time, add_lineage_columns
from orderlake.operators.joins import lookup_join
from orderlake.operators.projection import (
    repartition_by_columns,
    with_columns_evaluated_once,
)
from orderlake.operators.sequences import OrderedGroups
from orderlake.schema import SOURCE_COLUMNS, UPLOAD, UPLOAD_PREFIX

ACCEPTED = "accepted"

# Record-level errors in reporting priority order, mapped to the field each applies to.
ERROR_FIELDS = {
    "bad_quantity": "quantity",
    "nonpositive_quantity": "quantity",
    "bad_status": "order_status",
    "bad_price": "unit_price",
    "bad_created_at": "created_at",
    "bad_updated_at": "updated_at",
}

_FILE_COLUMNS = ("object_id", "object_name", "finalized_at", "size_bytes")
_HEADER_CHECK_COLUMNS = ("file_fault", "missing")
_FIRST_RECORD_NO = 2
_CHUNK_RECORDS = 500


def filter_upload_files(objects: DataFrame) -> DataFrame:
    """Return the bucket objects under the upload prefix, regardless of file name or extension."""
    return objects.filter(col("object_name").startswith(UPLOAD_PREFIX))


def check_headers(objects: DataFrame) -> DataFrame:
    """Return each upload's ``header``, ``records`` (header line first) and any file-level error.

    ``file_fault`` is ``oversized_record``, ``bad_encoding``, ``no_header``, ``missing_columns`` or
    null, and ``missing`` lists the missing columns.
    """
    text, header = col("text"), col("header")
    missing_columns = array_join(array_except(lit(sorted(SOURCE_COLUMNS)), header), ",")
    error_conditions = {
        "oversized_record": col("content").isNull(),
        "bad_encoding": text.isNull(),
        "no_header": header.isNull(),
        "missing_columns": col("missing").isNotNull(),
    }
    files = filter_upload_files(objects).withColumn("text", decode_utf8(col("content")))
    if not _is_split_into_parts(objects):
        part_defaults = {
            "size_bytes": length("content").cast("long"),
            "records_before": lit(0),
        }
        files = files.withColumns(part_defaults)
    return (
        with_columns_evaluated_once(files, text=text, header=parse_header(text))
        .withColumn("missing", nullif(missing_columns, lit("")))
        .withColumn("file_fault", first_matching_rule(error_conditions))
        .withColumn("records", when(header.isNotNull(), split_records(text)))
        .select(
            *_FILE_COLUMNS,
            *_HEADER_CHECK_COLUMNS,
            "header",
            "records",
            "records_before",
        )
    )


def parse_records(objects: DataFrame) -> DataFrame:
    """Return one row per data record, with the nine order fields as strings in the struct ``sent``.

    Columns are resolved against each file's own header. A file without data records produces one
    row with a null ``record_no``.
    """
    chunk_starts = sequence(
        lit(_FIRST_RECORD_NO),
        greatest(size("records"), lit(_FIRST_RECORD_NO)),
        lit(_CHUNK_RECORDS),
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("records", start, _CHUNK_RECORDS)
    )
    column_indices = transform(
        lit(list(SOURCE_COLUMNS)), lambda name: last_column_index(col("header"), name)
    )
    chunked = (
        check_headers(objects)
        .select("*", column_indices.alias("places"))
        .select("*", posexplode(chunks).alias("chunk_no", "chunk"))
        .drop("header", "records")
    )
    chunk_offset = col("records_before") + col("chunk_no").cast("long") * _CHUNK_RECORDS
    record_no = chunk_offset + col("place") + _FIRST_RECORD_NO
    raw_fields = (
        unquote(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    return (
        (
            chunked
            if _is_split_into_parts(objects)
            else repartition_by_columns(chunked, "object_id", "chunk_no")
        )
        .select("*", posexplode_outer("chunk").alias("place", "record"))
        .withColumn("fields", split_fields(col("record")))
        .select(
            *_FILE_COLUMNS,
            *_HEADER_CHECK_COLUMNS,
            record_no.alias("record_no"),
            struct(*raw_fields).alias("sent"),
        )
    )


def read_csv_by_header(objects: DataFrame) -> DataFrame:
    """Return unvalidated data records as strings. Empty fields stay empty; missing ones are null."""
    records = parse_records(objects).filter(col("record_no").isNotNull())
    return records.select("object_id", "record_no", "sent.*")


def record_error_conditions() -> dict[str, Column]:
    """Return an independent predicate for each error, for rows from :func:`validate_records`."""
    quantity = col("quantity")
    total_overflows = is_positive_quantity(quantity) & col("order_total").isNull()
    return {
        "bad_quantity": quantity.isNull(),
        "nonpositive_quantity": quantity <= 0,
        "bad_status": ~is_valid_status(col("order_status")),
        "bad_price": col("unit_price").isNull() | total_overflows,
        "bad_created_at": col("created_at").isNull(),
        "bad_updated_at": col("updated_at").isNull(),
    }


def validate_records(objects: DataFrame) -> DataFrame:
    """Run :func:`parse_records`, adding typed order columns and the first error as ``fault``."""
    raw_fields = col("sent")
    parsed_columns = {name: raw_fields[name] for name in SOURCE_COLUMNS} | {
        "quantity": parse_integer(raw_fields["quantity"]),
        "unit_price": parse_price(raw_fields["unit_price"]),
        "created_at": parse_iso_timestamp(raw_fields["created_at"]),
        "updated_at": parse_iso_timestamp(raw_fields["updated_at"]),
        "order_date": order_date(raw_fields["created_at"]),
    }
    records = with_columns_evaluated_once(parse_records(objects), sent=raw_fields)
    return (
        with_columns_evaluated_once(records, **parsed_columns)
        .withColumn("order_total", order_total(col("quantity"), col("unit_price")))
        .withColumn("fault", first_matching_rule(record_error_conditions()))
    )


def aggregate_file_verdicts(records: DataFrame) -> DataFrame:
    """Return one ``verdict`` per file: ``accepted``, or the first error and its ``record_no``.

    The ``records`` column counts the file's data records. ``rows_loaded`` and ``loaded_total`` are
    their count and total amount if the file is accepted, otherwise 0.
    """
    first_error_aggs = (
        F.min(when(col("fault") == error, col("record_no"))).alias(error)
        for error in ERROR_FIELDS
    )
    files = records.groupBy(*_FILE_COLUMNS, *_HEADER_CHECK_COLUMNS).agg(
        count("record_no").alias("records"),
        F.sum("order_total").alias("total"),
        *first_error_aggs,
    )
    error_record_no = least(*ERROR_FIELDS)
    record_error = first_matching_rule(
        {error: col(error) == error_record_no for error in ERROR_FIELDS}
    )
    verdict = coalesce("file_fault", record_error, lit(ACCEPTED))
    return files.withColumn("verdict", verdict).select(
        *_FILE_COLUMNS,
        "verdict",
        "missing",
        when(col("file_fault").isNull(), error_record_no).alias("record_no"),
        "records",
        when(is_accepted(), col("records")).otherwise(0).alias("rows_loaded"),
        to_amount(when(is_accepted(), col("total"))).alias("loaded_total"),
    )


def validate_files(objects: DataFrame) -> DataFrame:
    """Validate bucket objects, returning only the result of :func:`aggregate_file_verdicts`."""
    return aggregate_file_verdicts(validate_records(objects))


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def with_record_offsets(verdicts: DataFrame) -> DataFrame:
    """Return each accepted file's offset, ``turn``: the record count of earlier accepted files.

    Expects verdicts that have already been stored.
    """
    files = verdicts.filter(is_accepted()).select(
        "object_id", "finalized_at", "records"
    )
    ordered_files = OrderedGroups.of(
        files, [], ["finalized_at", "object_id"], like=files
    )
    running_totals = ordered_files.running(
        totals={"through": col("records")}
    ).to_frame()
    return running_totals.select(
        "object_id", (col("through") - col("records")).alias("turn")
    )


def stage_uploads(
    records: DataFrame, verdicts: DataFrame, start_time: Column | None = None
) -> DataFrame:
    """Stage one row per record of each accepted file.

    The ingestion timestamp increases by one microsecond per record, so if an order appears twice in
    a file, the merge keeps the later record.
    """
    rejected = verdicts.filter(~is_accepted()).select("object_id")
    return _stage_records(
        lookup_join(records, rejected, ["object_id"], "anti"), load_time(start_time)
    )


def stage_uploads_in_order(
    records: DataFrame, offsets: DataFrame, start_time: Column
) -> DataFrame:
    """Stage like :func:`stage_uploads`, with ingestion timestamps also increasing across files."""
    return _stage_records(
        lookup_join(records, offsets, ["object_id"]),
        add_micros(start_time, col("turn")),
    )


def _stage_records(records: DataFrame, file_time: Column) -> DataFrame:
    ingested_at = add_micros(file_time, col("record_no"))
    return conform_orders(
        add_lineage_columns(records.dropna(subset="record_no"), UPLOAD, ingested_at)
    )


def _is_split_into_parts(objects: DataFrame) -> bool:
    return "records_before" in objects.columns
