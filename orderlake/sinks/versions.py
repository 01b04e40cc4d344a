"""A commit log of small, sequentially numbered JSON files. The highest version is current."""

import json
from bisect import bisect_left
from collections.abc import Callable
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from orderlake.storage import Location

_MAX_ATTEMPTS = 100


class VersionLog:
    """A commit log in which publishing an entry atomically makes a change visible to readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0
        self._text = lru_cache(maxsize=4)(
            lambda version: self._file(version).read_text()
        )

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Versions are contiguous, so an exponential search finds it without listing the whole log.
        """
        latest_known, stride = self._known, 1
        while self._file(latest_known + stride).exists():
            latest_known = latest_known + stride
            stride = stride * 2
        candidates = range(latest_known + 1, latest_known + stride)
        latest_known += bisect_left(
            candidates, True, key=lambda version: not self._file(version).exists()
        )
        self._known = latest_known
        return latest_known

    def current_before(self, lookback: timedelta) -> int:
        """Return the version that was current ``lookback`` ago."""
        versions = range(1, self.latest() + 1)
        return bisect_left(
            versions, True, key=lambda version: self._file(version).age() < lookback
        )

    def read(self, version: int | None = None) -> dict | None:
        """Return the entry for a version (default: latest), or ``None`` for version 0."""
        version = self.latest() if version is None else version
        return json.loads(self._text(version)) if version else None

    def publish(self, build_entry: Callable[[int], dict]) -> int:
        """Commit ``build_entry(version)`` as the next version, retrying on a concurrent commit."""
        for _ in range(_MAX_ATTEMPTS):
            version = self.latest() + 1
            if self._file(version).create_text(json.dumps(build_entry(version))):
                return version
        raise OSError(f"could not publish a new version in {self._folder}")

    def stream(self) -> DataFrame:
        """Stream the ``version`` of each entry as it is committed."""
        Location(self._spark, self._folder).create_folder()
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        entries = reader.text(self._folder, wholetext=True, pathGlobFilter="*.json")
        version = substring_index("_metadata.file_name", ".", 1).cast("long")
        return entries.select(version.alias("version"))

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:012d}.json")
