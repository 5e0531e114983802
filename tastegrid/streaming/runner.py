"""Shared infrastructure for streaming jobs: sources, sinks, checkpoints and triggers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tastegrid.inputs import Inputs
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources.jdbc import Database
from tastegrid.sources.parquet import stream_table
from tastegrid.sources.store import StoredTable
from tastegrid.workspace import materialize, new_folder, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Without an `interval`, such as "1 minute", the stream processes all available input and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """One run of a streaming job. A new run with the same `output` resumes from its checkpoints."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, trigger_config: Pace
    ) -> None:
        if isinstance(source, Database):
            raise TypeError("A stream reads a folder of files, not a database")
        self.inputs = Inputs(spark, source)
        self.output = output or new_folder(spark, "stream")
        self._spark = spark
        self._source = source
        self._pace = trigger_config
        self._writers: list[DataStreamWriter] = []

    def read(self, name: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        return stream_table(self._spark, self._source, name, self._pace.files_per_batch)

    def table(
        self,
        name: str,
        schema: StructType | str,
        rule: MergeRule,
        initial: DataFrame | None = None,
    ) -> StoredTable:
        """Return a stored table under the job's output directory."""
        return StoredTable(self._spark, f"{self.output}/{name}", schema, rule, initial)

    def upsert(
        self,
        stream_df: DataFrame,
        table: StoredTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert each micro-batch into `table` exactly once, applying `transform` first if given.

        After a restart, Spark may replay the last batch with the same batch id. The id is committed
        with the rows, so a batch that was already written is detected and skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            tag, latest = f"batch={batch_id}", table.latest()
            if latest and latest.tag == tag:
                # A stateful query commits its state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            elif transform is None:
                table.upsert_batch(batch_df, tag)
            else:
                # Use the job's session, since the streaming session lacks adaptive query execution.
                with scratch_scope(self._spark):
                    table.upsert_batch(
                        transform(materialize(batch_df, self._spark)), tag
                    )

        self._add(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            table.path,
        )

    def append(self, stream_df: DataFrame, name: str) -> None:
        """Append the stream's rows exactly once to a Parquet directory under the job's output."""
        path = f"{self.output}/{name}"
        self._add(stream_df.writeStream.format("parquet").option("path", path), path)

    def _add(self, writer: DataStreamWriter, path: str) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option("checkpointLocation", f"{path}/_checkpoint").trigger(
            **trigger
        )
        self._writers.append(writer)

    def run(self) -> None:
        """Run all queries until they terminate. If one fails, stop the rest and raise its error."""
        queries = []
        try:
            queries.extend(writer.start() for writer in self._writers)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
