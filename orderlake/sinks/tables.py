"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and a retried append duplicates rows. To avoid
both, each write goes to a new folder and is committed by a version file that lists the table's
folders. Data files are never modified or deleted: a failed job leaves the last version intact, and
readers keep a consistent snapshot.
"""

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_extract, substring_index
from pyspark.sql.types import StructType

from orderlake.session import scanned_bytes, write_parquet
from orderlake.sinks.versions import VersionLog
from orderlake.storage import Location

Transform = Callable[[DataFrame], DataFrame]

SMALL_INPUT_BYTES = 16 * 2**20

FOLDER_COLUMN = "_folder"

_WRITE_ID_COLUMN = "write_id"


class ConflictError(RuntimeError):
    """Raised when a concurrent job has rewritten the same rows. The table remains consistent."""


class Step(NamedTuple):
    """A unit of work, such as a micro-batch, numbered in increasing order within a job.

    ``position`` is a job-defined offset that records the progress reached by the step.
    """

    job: str
    number: int
    position: int | list[int] | None = None


class Table:
    """A versioned table at ``path``. If ``schema`` is omitted, it is taken from the written rows.

    Writes tagged with a :class:`Step` are idempotent: the step is committed with its rows and
    skipped on replay, which gives retried jobs exactly-once semantics.
    """

    max_writes = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._data = f"{path}/data"
        self._versions = VersionLog(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the current version, incremented on each commit, or 0 if there is no table."""
        return self._versions.latest()

    def ensure(self) -> Self:
        """Create an empty table with the configured schema if the table does not exist."""
        if not self.version():
            self._publish(self.schema, lambda folders: folders)
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Initialize a missing table from existing Parquet data without copying or modifying it."""
        if not self.version():
            self._publish(
                self.schema, lambda _: [Location(self.spark, parquet_path).url]
            )
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest). A missing table with a schema reads as empty."""
        if version is not None and version < self._state()["readable_from"]:
            raise FileNotFoundError(
                f"version {version} of {self.path} held rows that were erased"
            )
        state = self._state(version)
        return self._scan(state["folders"], self._schema_of(state))

    def read_with_folders(self) -> DataFrame:
        """Read the current rows as stored, with each row's source folder in ``FOLDER_COLUMN``."""
        state = self._state()
        return self._scan_with_folders(state["folders"], self._schema_of(state))

    def added_by(self, versions: Collection[int]) -> DataFrame:
        """Return the rows added by ``versions``. Rewrites and uncommitted writes add none.

        If the versions are contiguous from version 1, return the snapshot at the last of them. If
        any is no longer readable, return the full current snapshot.
        """
        if versions and min(versions) < self._state()["readable_from"]:
            return self.read()
        if versions and len(set(versions)) == max(versions):
            return self.read(max(versions))
        added_folders = [
            folder for version in versions for folder in self._state(version)["added"]
        ]
        return self._scan(added_folders, self._schema_of(self._state()))

    def commits(self) -> DataFrame:
        """Stream the ``version`` of each commit once it is visible to readers."""
        return self._versions.stream()

    def as_sql(self, version: int | None = None) -> str:
        """Return SQL that reads a version from any Spark session, e.g. to define a view."""
        state = self._state(version)
        schema = self._schema_of(state)
        folders = state["folders"]

        def build_select(source: str, column_expr: Callable[[str], str]) -> str:
            casts = (
                f"try_cast({column_expr(f.name)} AS {f.dataType.simpleString()})"
                for f in schema
            )
            columns = (
                f"{column} AS {quoted(name)}"
                for column, name in zip(casts, schema.names)
            )
            return f"SELECT {', '.join(columns)} {source}"

        def build_from_clause(path: str, pattern: str = "") -> str:
            return f"FROM parquet.{quoted(Location(self.spark, path).url + pattern)}"

        def resolve_column(name: str) -> str:
            partition_expr = "regexp_extract(_metadata.file_path, '=([^/]*)/[^/]*$')"
            return partition_expr if name == self.partition_by else quoted(name)

        queries = [
            build_select(build_from_clause(folder), quoted)
            for folder in folders
            if _is_external_folder(folder)
        ]
        if managed_folders := [
            folder for folder in folders if not _is_external_folder(folder)
        ]:
            queries.append(
                build_select(
                    build_from_clause(self._data, f"/{{{','.join(managed_folders)}}}"),
                    resolve_column,
                )
            )
        return " UNION ALL ".join(queries) or build_select(
            "WHERE false", lambda _: "NULL"
        )

    def folders(self, version: int | None = None) -> list[str]:
        """Return a version's Parquet folder paths, for tools that read them directly."""
        return [self._locate(folder) for folder in self._state(version)["folders"]]

    def last_step(self, job: str) -> Step | None:
        """Return the last step that the job committed to this table, if any."""
        committed = self._state()["steps"].get(job)
        return (
            Step(job, committed["number"], committed["position"]) if committed else None
        )

    def next_step(self, job: str) -> Step:
        last = self.last_step(job)
        return Step(job, last.number + 1 if last else 0)

    def has(self, step: Step | None) -> bool:
        return step is not None and _is_step_committed(step, self._state())

    def version_before(self, step: Step) -> int:
        """Return the version preceding a job's last committed step, even during a replay."""
        committed = self._state()["steps"][step.job]
        if committed["number"] != step.number:
            raise ValueError(
                f"step {step.number} is not the last one that reached {self.path}"
            )
        return committed["version"] - 1

    def rows_of(self, step: Step) -> DataFrame:
        """Return the rows written by a job's last committed step."""
        return self.added_by([self.version_before(step) + 1])

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append rows, compacting small writes if an unpartitioned table exceeds ``max_writes``."""
        if self.has(step):
            return
        schema = self.schema or rows.schema
        new_folders = self._write(rows)
        self._publish(schema, lambda folders: folders + new_folders, step, new_folders)
        folders = self._state()["folders"]
        if len(folders) > self.max_writes and not self.partition_by:
            with suppress(ConflictError):
                self._exchange(self._small_writes(folders), schema, self._merged)

    def replace(self, rows: DataFrame, step: Step | None = None) -> int:
        """Overwrite the table and return the version that contains the new rows."""
        if self.has(step):
            return self.version_before(step) + 1
        new_folders = self._write(rows)
        return self._publish(
            self.schema or rows.schema, lambda _: new_folders, step, new_folders
        )

    def rewrite(
        self,
        transform: Transform | None = None,
        partitions: Collection[date | str] | None = None,
        step: Step | None = None,
    ) -> None:
        """Replace all rows, or only those in ``partitions``, with ``transform(rows)``.

        The output uses the table's partitioning and clustering. Other partitions and concurrently
        appended rows are unaffected. Adopted external data is unpartitioned and always rewritten.
        """
        state = self._state()
        folders = state["folders"]
        if partitions is not None:
            suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
            folders = [
                name
                for name in folders
                if _is_external_folder(name) or name.endswith(suffixes)
            ]
        if not self.has(step):
            self._exchange(folders, self._schema_of(state), transform, step)

    def delete(
        self,
        flag_rows: Transform,
        version: int | None = None,
        losing: Collection[str] = (),
    ) -> None:
        """Delete rows where ``flag_rows`` sets ``doomed`` to true, rewriting only affected folders.

        ``losing`` lists folders already known to contain rows to delete, as returned by
        :func:`get_source_folders`. Only the remaining folders are scanned for matches.
        """
        state = self._state(version)
        schema, folders, losing = self._schema_of(state), state["folders"], set(losing)
        if folders_to_scan := [name for name in folders if name not in losing]:
            rows_to_delete = flag_rows(
                self._scan_with_folders(folders_to_scan, schema)
            ).filter("doomed")
            if len(folders_to_scan) > 1:
                losing |= get_source_folders(rows_to_delete)
            elif not rows_to_delete.isEmpty():
                losing.update(folders_to_scan)
        affected_folders = [name for name in folders if name in losing]
        self._exchange(
            affected_folders,
            schema,
            lambda rows: flag_rows(rows).filter("NOT doomed")[schema.names],
        )

    def close_history(self) -> None:
        """Disable time travel to versions before the current one, which may contain erased rows."""
        if current_version := self.version():
            state_updates = {"added": [], "readable_from": current_version}
            self._versions.publish(
                lambda version: self._state(version - 1) | state_updates
            )

    def unused_folders(
        self, grace_period: timedelta, min_version: int | None = None
    ) -> list[str]:
        """Return the URLs of unreferenced folders for the storage retention job to remove.

        Folders that were current or written within ``grace_period`` are retained, as a reader or
        writer may still be using them. Versions from ``min_version`` onward are also retained.
        """
        first_version = min(
            self._versions.current_before(grace_period), min_version or math.inf
        )
        retained_states = (
            self._state(version) for version in range(first_version, self.version() + 1)
        )
        referenced = {
            name.split("/")[0] for state in retained_states for name in state["folders"]
        }
        all_folders = Location(self.spark, self._data).children()
        unreferenced = (
            Location(self.spark, f"{self._data}/{f}")
            for f in all_folders
            if f not in referenced
        )
        return [folder.url for folder in unreferenced if folder.age() >= grace_period]

    def _state(self, version: int | None = None) -> dict:
        return _empty_table_state() | (self._versions.read(version) or {})

    def _schema_of(self, state: dict) -> StructType:
        if not (state["schema"] or self.schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.schema or StructType.fromJson(state["schema"])

    def _publish(
        self,
        schema: StructType,
        update_folders: Callable[[list[str]], list[str]],
        step: Step | None = None,
        added_folders: Sequence[str] = (),
    ) -> int:
        def build_next_state(version: int) -> dict:
            state = self._state(version - 1)
            if step and _is_step_committed(step, state):
                return state | {"added": []}
            if step:
                state["steps"][step.job] = step._asdict() | {"version": version}
            folders = update_folders(state["folders"])
            return state | {
                "schema": schema.jsonValue(),
                "folders": folders,
                "added": added_folders,
            }

        return self._versions.publish(build_next_state)

    def _exchange(
        self,
        old_folders: list[str],
        schema: StructType,
        transform: Transform | None,
        step: Step | None = None,
    ) -> None:
        if not old_folders and not step:
            return
        rows = self._scan(old_folders, schema)
        new_folders = (
            self._write(transform(rows) if transform else rows) if old_folders else []
        )
        removed_folders = set(old_folders)

        def replace_folders(folders: list[str]) -> list[str]:
            if not removed_folders.issubset(folders):
                raise ConflictError(
                    f"another job has rewritten the same rows of {self.path}"
                )
            return [
                folder for folder in folders if folder not in removed_folders
            ] + new_folders

        self._publish(schema, replace_folders, step)

    def _small_writes(self, folders: list[str]) -> list[str]:
        """Select folders to compact, skipping a large one until smaller ones add up to its size."""
        sizes = {
            folder: Location(self.spark, self._locate(folder)).size()
            for folder in folders
        }
        selected: list[str] = []
        for folder in sorted(folders, key=sizes.get):
            if len(selected) >= 2 and sizes[folder] > sum(map(sizes.get, selected)):
                break
            selected.append(folder)
        return selected

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        dfs = [
            self.spark.read.schema(schema).parquet(f)
            for f in folders
            if _is_external_folder(f)
        ]
        if managed_paths := [
            self._locate(folder)
            for folder in folders
            if not _is_external_folder(folder)
        ]:
            reader = self.spark.read.schema(schema).option("basePath", self._data)
            dfs.append(reader.parquet(*managed_paths).drop(_WRITE_ID_COLUMN))
        if not dfs:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        return reduce(DataFrame.unionByName, dfs).to(schema.toNullable())

    def _scan_with_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        managed_rows = self._scan(
            [name for name in folders if not _is_external_folder(name)], schema
        )
        relative_path = substring_index(input_file_name(), "/data/", -1)
        rows = managed_rows.withColumn(
            FOLDER_COLUMN, regexp_extract(relative_path, "^(.*)/", 1)
        )
        for name in filter(_is_external_folder, folders):
            rows = rows.unionByName(
                self._scan([name], schema).withColumn(FOLDER_COLUMN, lit(name))
            )
        return rows

    def _locate(self, folder: str) -> str:
        return folder if _is_external_folder(folder) else f"{self._data}/{folder}"

    def _write(self, rows: DataFrame) -> list[str]:
        """Write rows to new, uncommitted folders and return the folder names."""
        if self.schema:
            rows = rows.selectExpr(*self.schema.names).to(self.schema)
        folder = f"{_WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"
        target = self._locate(folder)
        if not self.partition_by:
            clustered = (
                rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows
            )
            write_parquet(clustered, target)
            return [folder]
        write_partitioned(rows, target, self.partition_by, self.cluster_by)
        entries = Location(self.spark, target).children()
        return [
            f"{folder}/{name}"
            for name in entries
            if name.startswith(f"{self.partition_by}=")
        ]


def materialize(rows: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with ``rows`` and read back the committed version."""
    return table.read(table.replace(rows))


def get_source_folders(rows: DataFrame) -> set[str]:
    """Return the source folders of rows read from any tables by :meth:`Table.read_with_folders`."""
    return {name for (name,) in rows.select(FOLDER_COLUMN).distinct().collect()}


def write_partitioned(
    rows: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str]
) -> None:
    """Write partitioned Parquet with few files per partition, each sorted by ``cluster_by``.

    The rebalance hint splits skewed partitions across tasks. It would also coalesce a small input
    into one task that writes all files sequentially, so small inputs are hash-partitioned instead.
    """
    if scanned_bytes(rows) <= SMALL_INPUT_BYTES:
        repartitioned = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    else:
        repartitioned = rows.hint("rebalance", partition_by)
    write_parquet(
        repartitioned.sortWithinPartitions(partition_by, *cluster_by),
        path,
        partition_by,
    )


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _empty_table_state() -> dict:
    return {"schema": None, "folders": [], "added": [], "steps": {}, "readable_from": 0}


def _is_external_folder(folder: str) -> bool:
    return not folder.startswith(f"{_WRITE_ID_COLUMN}=")


def _is_step_committed(step: Step, state: dict) -> bool:
    return (
        step.job in state["steps"] and state["steps"][step.job]["number"] >= step.number
    )
