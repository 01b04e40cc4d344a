"""Audit reports on CSV uploads and their senders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    create_map,
    explode,
    inline,
    length,
    lit,
    sha2,
    struct,
    substr,
    substring_index,
    trunc,
    unhex,
    when,
    zeroifnull,
)

from orderlake.functions.rules import most_frequent
from orderlake.functions.times import HOUR, elapsed_micros, utc_date
from orderlake.lanes.uploads import (
    ERROR_FIELDS,
    check_headers,
    is_accepted,
    validate_records,
    record_error_conditions,
    filter_upload_files,
)
from orderlake.operators.joins import lookup_join
from orderlake.operators.sequences import OrderedGroups
from orderlake.schema import SOURCE_COLUMNS, UPLOAD_PREFIX
from orderlake.session import checkpoint_to_storage


def find_record_errors(objects: DataFrame) -> DataFrame:
    """List all invalid fields in files with a valid header, so one resubmission can fix them."""
    errors = (
        when(
            condition, struct(lit(error_code), col("sent")[ERROR_FIELDS[error_code]])
        ).cast("struct<fault: string, field_value: string>")
        for error_code, condition in record_error_conditions().items()
    )
    return (
        validate_records(objects)
        .filter(col("file_fault").isNull() & col("record_no").isNotNull())
        .select("object_id", "record_no", inline(array_compact(array(*errors))))
    )


def sender_scorecard(validation_results: DataFrame) -> DataFrame:
    """Summarize files sent and rejected, rows loaded and the top error, per sender and week."""
    week_start = trunc(utc_date("finalized_at"), "week").alias("week_start")
    result_counts = validation_results.groupBy(
        _extract_sender(), week_start, "verdict"
    ).agg(count("*").alias("files"), F.sum("rows_loaded").alias("rows_loaded"))

    rejected_count = F.sum(when(is_accepted(), 0).otherwise(col("files")))
    return result_counts.groupBy("sender", "week_start").agg(
        F.sum("files").alias("files"),
        rejected_count.alias("refused_files"),
        (rejected_count / F.sum("files")).alias("refusal_rate"),
        F.sum("rows_loaded").alias("rows_loaded"),
        most_frequent("verdict", "files", among=~is_accepted()).alias("top_fault"),
    )


def detect_header_drift(objects: DataFrame) -> DataFrame:
    """Report missing and ignored header columns per sender, with first and last seen times."""
    required = lit(list(SOURCE_COLUMNS))
    findings = create_map(
        lit("ignored"),
        array_except("header", required),
        lit("missing"),
        array_except(required, "header"),
    )
    return (
        check_headers(objects)
        .select(
            _extract_sender(),
            "finalized_at",
            explode(findings).alias("finding", "names"),
        )
        .withColumn("column_name", explode("names"))
        .groupBy("sender", "column_name", "finding")
        .agg(
            count("*").alias("files"),
            F.min("finalized_at").alias("first_seen"),
            F.max("finalized_at").alias("last_seen"),
        )
    )


def track_resubmissions(validation_results: DataFrame) -> DataFrame:
    """Match each rejected file to the next accepted file with the same name, if any.

    ``later_refusals`` counts the failed attempts in between.
    """
    files = validation_results.select(
        "object_id", "object_name", "finalized_at", "verdict"
    )
    attempts = OrderedGroups.of(
        files, ["object_name"], ["finalized_at", "object_id"]
    ).running(totals={"try_no": lit(1)}, following={"next_try": col("object_id")})
    # A streak of rejections ends at an accepted file, or one past the last attempt for that name.
    streak_end = struct(
        (col("try_no") + when(is_accepted(), 0).otherwise(1)).alias("try_no"),
        *(
            when(is_accepted(), col(name)).alias(name)
            for name in ("object_id", "finalized_at")
        ),
    )
    is_streak_end = is_accepted() | col("next_try").isNull()
    return (
        attempts.running(following={"end": when(is_streak_end, streak_end)})
        .to_frame()
        .filter(~is_accepted())
        .select(
            "object_id",
            "object_name",
            "verdict",
            col("end.object_id").alias("fixed_by"),
            (elapsed_micros("finalized_at", "end.finalized_at") / HOUR).alias(
                "hours_to_fix"
            ),
            zeroifnull(col("end.try_no") - col("try_no") - 1).alias("later_refusals"),
        )
    )


def find_duplicate_files(objects: DataFrame) -> DataFrame:
    """Find byte-identical duplicates of earlier uploads, which the lane would load again.

    Files are compared by their SHA-256 digests, so no content is shuffled.
    """
    size = length("content").cast("long")
    files = checkpoint_to_storage(
        filter_upload_files(objects)
        .filter(size > 0)
        .withColumns({"size_bytes": size, "digest": unhex(sha2("content", 256))})
        .drop("content")
    )
    first_upload = F.min(struct("finalized_at", "object_id", "object_name")).alias(
        "original"
    )
    groups = files.groupBy("digest").agg(first_upload, count("*").alias("files"))
    return (
        lookup_join(
            files, checkpoint_to_storage(groups.filter(col("files") > 1)), ["digest"]
        )
        .filter(col("object_id") != col("original.object_id"))
        .select(
            "object_id",
            "object_name",
            col("original.object_id").alias("original_id"),
            (col("object_name") == col("original.object_name")).alias("same_name"),
            "size_bytes",
        )
    )


def _extract_sender() -> Column:
    """Return the first folder under the upload prefix as the sender, or null if there is none."""
    path = substr("object_name", lit(len(UPLOAD_PREFIX) + 1))
    return when(path.contains("/"), substring_index(path, "/", 1)).alias("sender")
