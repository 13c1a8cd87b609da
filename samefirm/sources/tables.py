"""Read the Parquet source tables and validate them against their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samefirm.sources import files, schemas
from samefirm.sources.checks import check_schema

# A Parquet row group is read by one task, and a table below this size has only a few of them.
_SMALL_TABLE_THRESHOLD_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class SourceTable:
    """A Parquet table, stored as a single file or a directory of files."""

    name: str
    schema: StructType

    def location(self, data_dir: str) -> str:
        """Return the table's default path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read_at(spark, self.location(data_dir), spread)

    def read_at(
        self, spark: SparkSession, location: str, spread: bool = False
    ) -> DataFrame:
        """Validate the schema and read the declared columns from ``location``.

        Set ``spread`` before expensive per-row work to repartition a small table by its key for
        more parallelism. Larger tables are never shuffled.
        """
        check_schema(spark.read.parquet(location).schema, self.schema, location)
        df = spark.read.schema(self.schema).parquet(location)
        if (
            spread
            and files.size_in_bytes(spark, location) < _SMALL_TABLE_THRESHOLD_BYTES
        ):
            return df.repartition(
                spark.sparkContext.defaultParallelism, self.schema.names[0]
            )
        return df

    def stream_at(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files in ``location``."""
        if files.size_in_bytes(spark, location):
            check_schema(spark.read.parquet(location).schema, self.schema, location)
        # By default Spark skips a file that is a week older than the newest one it has seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        parent, _, name = location.rstrip("/").rpartition("/")
        is_file = files.is_file(spark, location)
        return reader.parquet(f"{parent or '.'}/{{{name}}}" if is_file else location)


ACCOUNTS = SourceTable("crm_accounts", schemas.ACCOUNTS)
CLIENTS = SourceTable("client_master", schemas.CLIENTS)
ACCOUNT_UPDATES = SourceTable("account_updates", schemas.ACCOUNT_UPDATES)
EXTRACT_LINES = SourceTable("client_extract_lines", schemas.EXTRACT_LINES)
REVIEW_PAIRS = SourceTable("review_pairs", schemas.REVIEW_PAIRS)
PROSPECTS = SourceTable("prospects", schemas.PROSPECTS)
CLEANING_RULES = SourceTable("cleaning_rules", schemas.CLEANING_RULES)
