"""Base class for streaming jobs, with a checkpoint stored next to their tables and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from slotcast.session import scratch_folder, write_partitioned_parquet
from slotcast.sources.filesystem import FileSystem


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root folder, as they are only valid together.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID. Each table tracks the last
    batch it committed, so replays are idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint. By default, it processes all available data and then stops."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*streams).awaitTermination()


def replay_tables(
    job: StreamJob,
    *tables: DataFrame,
    num_deliveries: int = 2,
    batch_bytes: int = 16 << 30,
) -> DataFrame:
    """Replay static tables through a streaming job and return its output.

    Rows are assigned to deliveries round-robin, so they arrive out of time order. The job stops after each delivery
    and restarts from its checkpoint. A large delivery is split into micro-batches of ``batch_bytes``.
    """
    folder = scratch_folder(job.spark, "deliveries")
    fs = FileSystem(job.spark, folder)
    for table_index, df in enumerate(tables):
        delivery = pmod(
            monotonically_increasing_id() + spark_partition_id(), lit(num_deliveries)
        )
        write_partitioned_parquet(
            df.withColumn("delivery", delivery),
            f"{folder}/waiting/{table_index}",
            ["delivery"],
        )
        fs.make_folder(f"{folder}/arrived/{table_index}")
    for delivery in range(num_deliveries):
        for table_index in range(len(tables)):
            for pending_path in fs.glob(
                f"{folder}/waiting/{table_index}/delivery={delivery}"
            ):
                fs.rename(pending_path, f"{folder}/arrived/{table_index}/{delivery}")
        reader = job.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        )
        job.catch_up(
            *(
                reader.schema(table.schema).parquet(f"{folder}/arrived/{i}")
                for i, table in enumerate(tables)
            )
        )
    return job.read()
