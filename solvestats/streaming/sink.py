"""A keyed table kept current by streaming micro-batches.

Each micro-batch writes its rows to its own folder ``batch_id=<n>`` with
overwrite, so a batch that Spark replays after a failure or a restart
replaces its own output instead of adding to it (the writes are
idempotent).  Reading the table keeps, per key, the row that sorts last by
the table's order columns and then by batch id; rows from older fetches or
replayed batches therefore never win over newer ones.  Appending is
proportional to the batch, never to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from solvestats.operators.members import pick_latest
from solvestats.session import path_join
from solvestats.sources.tables import read_parquet

BATCH_COLUMN = "batch_id"


class KeyedTable:
    """Log-structured keyed table below ``path``.

    ``key`` names the key columns; ``order`` the columns deciding which of a
    key's rows is current (greatest wins, then the latest batch).
    """

    def __init__(self, path: str, schema: StructType, key: Sequence[str],
                 order: Sequence[str] = ()):
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.order = list(order)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        target = path_join(self.path, f"{BATCH_COLUMN}={int(batch_id)}")
        batch.select(*self.schema.names).write.mode("overwrite").parquet(target)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every stored row, with the batch that wrote it."""
        stored = StructType(list(self.schema.fields) + [StructField(BATCH_COLUMN, LongType())])
        return read_parquet(spark, self.path, stored)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of each key, with the batch that wrote it.

        With ``before``, only batches with a smaller number are looked at.
        """
        rows = self.rows(spark)
        if before is not None:
            rows = rows.filter(F.col(BATCH_COLUMN) < before)
        return pick_latest(rows, self.key, [F.col(c) for c in self.order] + [F.col(BATCH_COLUMN)])

    def read(self, spark: SparkSession) -> DataFrame:
        return self.current(spark).select(*self.schema.names)


def file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_table(stream: DataFrame, table: KeyedTable, checkpoint_dir: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 output_mode: str = "append", available_now: bool = True,
                 query_name: str | None = None):
    """Run ``stream`` into ``table`` with progress checkpointed in ``checkpoint_dir``.

    ``transform`` is applied to every micro-batch before it is written (for
    per-batch reductions and parsing).  With ``available_now`` the query
    processes everything present and stops; rerunning it with the same
    checkpoint continues where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        table.write_batch(out, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
