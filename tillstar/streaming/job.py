"""Base classes for streaming jobs that incrementally update a table from landing files.

A higher-precedence record for an id may arrive weeks late, so no watermark could evict state
without changing results. State that grows with the number of orders is therefore kept in
`KeyedTable`s on shared storage, not on executors. Each micro-batch writes the table version
matching its batch id, which makes replays idempotent.
"""

import logging
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.schemas import RAW_SCHEMAS
from tillstar.scratch import create_scratch_folder
from tillstar.sources.exports import raw_path, read_exports
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.parquet_tables import overwrite_table
from tillstar.warehouse.star import ExportStar

log = logging.getLogger(__name__)

# Limits micro-batch size so that a large backlog is processed in checkpointed, resumable steps.
BYTES_PER_BATCH = 256 * 2**30


class StaticTable:
    """A static lookup table that is too expensive to shuffle for every micro-batch join."""

    def __init__(self, df: DataFrame, key: str):
        self._rows = df
        self._key = key

    def for_batch(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return at least the rows whose join key occurs in the batch.

        The first batch processes the backlog and gets the full table. Later batches look up their
        keys in a sorted copy.
        """
        return self._rows if version == 0 else self._copy.read_keys(batch_df, before=1)

    @cached_property
    def _copy(self) -> KeyedTable:
        spark = self._rows.sparkSession
        table = KeyedTable(
            spark,
            create_scratch_folder(spark, "static"),
            self._rows.schema,
            [self._key],
        )
        table.replace(0, self._rows)
        return table


class StreamJob(ABC):
    """Streams raw tables from `landing_dir` and writes tables and checkpoints to `output_dir`."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.landing = landing_dir
        self.folder = output_dir
        self.files_per_batch = files_per_batch

    @cached_property
    def star(self) -> ExportStar:
        """The star schema over the landing exports, used for the job's static tables."""
        return ExportStar(read_exports(self.spark, self.landing))

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the job's streaming source DataFrame."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def landed(self, table_name: str) -> DataFrame:
        """Read a raw table as a file stream using its declared schema."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # By default, Spark skips files that are a week older than the newest file. The braces
        # make the path a glob, which can match either a single file or a directory.
        return reader.option("maxFileAge", "36500d").parquet(
            raw_path(self.landing, f"{{{table_name}}}")
        )

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a staging table, overwriting the previous batch's to keep storage bounded."""
        return overwrite_table(df, f"{self.folder}/staged/{name}")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggered at an interval like `1 minute` or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        self.apply_batch(batch_df, version)
        log.info("applied batch %d to %s", version, self.folder)
