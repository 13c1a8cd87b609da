"""Resumable best-candidate linkage, batched by state, for long-running jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.operators.blocking import block_sizes
from samefirm.operators.ranking import add_row_positions
from samefirm.plans import companies
from samefirm.sources.outputs import AppendTable, SnapshotTable
from samefirm.sources.workspace import (
    Lookup,
    run_concurrently,
    output_folder,
    temporary_stages,
)

_LINKS_SCHEMA = (
    "account_id string, client_key bigint, state_clean string, scores_sum double"
)


class BatchedLinkage:
    """A linkage run checkpointed to an output directory, so that any process can resume it.

    The cleaned sources and the batch plan are persisted once, so a restart skips cleaning and
    reads the same data. A batch is complete once its links are committed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._plan = SnapshotTable(spark, f"{output_dir}/plan")
        self._accounts = SnapshotTable(spark, f"{output_dir}/accounts")
        self._clients = SnapshotTable(spark, f"{output_dir}/clients")
        self.links = AppendTable(
            spark, f"{output_dir}/links", StructType.fromDDL(_LINKS_SCHEMA)
        )

    def run(
        self, data_dir: str, n_batches: int, stop_after: int | None = None
    ) -> list[int]:
        """Process pending batches, up to ``stop_after`` if set, and return their batch numbers."""
        if n_batches < 1:
            raise ValueError(f"n_batches must be at least 1, got {n_batches}")
        with temporary_stages():
            plan = self._plan.read_or_create(lambda: self._divide(data_dir, n_batches))
        planned = plan.agg(F.collect_set("batch")).first()[0]
        pending = sorted(set(planned) - set(self.links.committed()))[:stop_after]
        for batch in pending:
            with temporary_stages():
                self.links.append(self._link(batch), batch)
        return pending

    def _divide(self, data_dir: str, n_batches: int) -> DataFrame:
        """Assign states to batches round-robin, largest first, and write both sources by batch."""
        accounts, clients = companies.stage_valid_records(self._spark, data_dir)
        states = block_sizes(accounts, clients, ["state_clean"]).filter("n_pairs > 0")
        ranked = add_row_positions(states, [], [F.desc("n_pairs"), "state_clean"])
        plan = Lookup(
            ranked.selectExpr("state_clean", f"int(position % {n_batches}) AS batch")
        )

        def write_snapshot(table: SnapshotTable, records: DataFrame) -> None:
            table.replace(plan.join_to(records, "state_clean"), partition_by=["batch"])

        run_concurrently(
            self._spark,
            lambda: write_snapshot(self._accounts, accounts),
            lambda: write_snapshot(self._clients, clients),
        )
        return plan.rows

    def _link(self, batch: int) -> DataFrame:
        accounts, clients = (
            table.read().filter(f"batch = {batch}").drop("batch")
            for table in (self._accounts, self._clients)
        )
        accounts_with_state = accounts.withColumn("state", F.col("state_clean"))
        links = companies.find_best_links(accounts_with_state, clients, "state")
        return links.withColumnRenamed("state", "state_clean")


def resume_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Run the linkage, stop before the last batch, then resume from the same output directory.

    Returns the committed links, which match those of an uninterrupted run.
    """
    run_dir = output_folder(spark, output_dir, "resume_linkage")
    BatchedLinkage(spark, run_dir).run(data_dir, n_batches, stop_after=n_batches - 1)
    restarted = BatchedLinkage(spark, run_dir)
    restarted.run(data_dir, n_batches)
    return restarted.links.read()
