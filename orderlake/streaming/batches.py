"""Exactly-once processing of a stream's micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit
from pyspark.sql.streaming import StreamingQuery

from orderlake.session import scratch_scope
from orderlake.sinks.tables import Step, Table


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Step], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes ``handler`` each micro-batch and a step that is stable on replay.

    The query triggers every ``trigger_interval``, such as ``"1 minute"``. If omitted, the query
    processes all available data and stops.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        sc = batch.sparkSession.sparkContext
        sc.setLocalProperty("spark.scheduler.pool", "streams")
        # The query id is tied to the checkpoint, so a fresh query is not mistaken for a replay.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(stream.sparkSession):
            handler(batch, Step(query_id or checkpoint_path, batch_id))

    return (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


class LiveView(ABC):
    """A materialized view of a stream. Its tables and checkpoint are stored under ``folder``.

    The result does not depend on batching, arrival order or restarts.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def update(self, batch: DataFrame, step: Step) -> None:
        """Apply one micro-batch idempotently. A replay completes any missing writes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            stream, self.update, f"{self.folder}/checkpoint", trigger_interval
        )

    def follow(
        self, tables: Sequence[Table], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Stream rows committed to ``tables`` into the view. Rewritten rows are not reprocessed."""

        def process_commits(commits: DataFrame, step: Step) -> None:
            versions_by_table = (
                commits.groupBy("table").agg(collect_list("version")).collect()
            )
            if added_dfs := [
                tables[index].added_by(versions)
                for index, versions in versions_by_table
            ]:
                self.update(reduce(DataFrame.unionByName, added_dfs), step)

        streams = (
            table.commits().withColumn("table", lit(index))
            for index, table in enumerate(tables)
        )
        commits = reduce(DataFrame.union, streams)
        return for_each_batch(
            commits, process_commits, f"{self.folder}/checkpoint", trigger_interval
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in the stream and return the updated view."""
        self.start(stream).awaitTermination()
        return self.read()
