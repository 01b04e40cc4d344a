"""Quarantine files rejected by the upload lane for manual review.

The library never deletes an uploaded file. Rejected files are copied to the quarantine folder, and
all jobs then ignore the originals. :func:`get_files_pending_removal` lists those originals for the
bucket's own retention job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    unix_micros,
    when,
)

from orderlake.functions.times import at_micros
from orderlake.lanes.uploads import is_accepted
from orderlake.operators.ranking import max_row_per_key
from orderlake.schema import REJECTED_PREFIX
from orderlake.session import checkpoint_to_storage
from orderlake.sources.bucket import Bucket
from orderlake.storage import Location

_MAX_FILE_NAME_LENGTH = 255


def get_rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return the quarantined files and their rejection reasons.

    Rejected files are stored under their base name, so only the latest file with each base name is
    retained. ``files_moved`` also counts the overwritten files.
    """
    latest_file = F.max(
        struct("finalized_at", "object_id", "object_name", "verdict", "size_bytes")
    )
    return (
        validation_results.filter(~is_accepted())
        .groupBy(concat(lit(REJECTED_PREFIX), _base_name()).alias("rejected_name"))
        .agg(latest_file.alias("last"), count("*").alias("files_moved"))
        .select("rejected_name", "last.*", "files_moved")
        .drop("finalized_at")
    )


def quarantine_files(
    validation_results: DataFrame,
    previous_results: DataFrame,
    bucket: Bucket,
    root: str,
) -> None:
    """Idempotently copy newly rejected files to the quarantine folder under ``root``.

    A file is skipped if a newer rejected file, including one in ``previous_results``, has the same
    target name. ``previous_results`` is read only from the earliest new rejection onward, and not
    at all if there are no new rejections.
    """
    rejected = validation_results.filter(~is_accepted())
    earliest_micros = rejected.agg(unix_micros(F.min("finalized_at"))).first()[0]
    if earliest_micros is None:
        return
    previously_rejected = previous_results.filter(
        ~is_accepted() & (col("finalized_at") >= at_micros(earliest_micros))
    )
    candidates = rejected.withColumn("is_new", lit(True)).unionByName(
        previously_rejected, allowMissingColumns=True
    )
    with_targets = candidates.withColumn("target", _safe_file_name(_base_name()))
    files_to_copy = max_row_per_key(
        with_targets, ["target"], ["finalized_at", "object_id"]
    ).filter("is_new")
    folder = Location(validation_results.sparkSession, f"{root}/{REJECTED_PREFIX}")
    folder.create_folder()
    bucket.copy(
        checkpoint_to_storage(
            files_to_copy["object_id", "object_name", "finalized_at", "target"]
        ),
        folder.url,
    )


def get_files_pending_removal(
    listing: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the listed uploads that were rejected and have not since been overwritten."""
    return listing.join(validation_results.filter(~is_accepted()), "object_id", "semi")


def _base_name() -> Column:
    return substring_index("object_name", "/", -1)


def _safe_file_name(name: Column) -> Column:
    """Replace object names that are not valid file names with their SHA-256 digest."""
    is_invalid = name.isin("", ".", "..") | name.contains("\0")
    is_too_long = octet_length(name) > _MAX_FILE_NAME_LENGTH
    return when(is_invalid | is_too_long, sha2(name, 256)).otherwise(name)
