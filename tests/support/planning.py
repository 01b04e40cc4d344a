"""Context managers that force alternative Spark query plans on small inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession


@contextmanager
def changed_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def planned_as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: salted joins, chunked groups and no partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        patch("orderlake.operators.joins.BROADCAST_BYTES", -1),
        patch("orderlake.operators.sequences.LEAST_PIECE_ROWS", 1),
        patch("orderlake.sinks.tables.SMALL_INPUT_BYTES", -1),
        changed_settings(spark, overrides),
    ):
        yield
