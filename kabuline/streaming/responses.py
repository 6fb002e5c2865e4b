"""Ingest provider responses continuously as they land.

Each micro-batch first lands its raw rows into a responses table, committed
under the batch id so a replayed batch adds nothing.  A run is closed once a
newer run has started landing (or when the caller closes all runs after the
source is drained); a closed run is ingested with the batch ingest, under a
commit id that counts the batches it landed in, so restarts neither lose nor
double rows, and rows that land after the run was closed bring it up to date.
A retry within a run replaces the earlier fetch because the ingest
takes each symbol's latest request.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabuline.operators.responses import payload_quarantine
from kabuline.plans import ingest as I
from kabuline.schemas import (
    FETCH_ERRORS,
    PAYLOAD_QUARANTINE,
    PRICE_RESPONSES,
    RUN_FIRST_REQUESTS,
    STOCKS,
)
from kabuline.sources import stocks_table


def response_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(PRICE_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class RunIngest:
    """Tables and state of one continuous ingest.  Use :meth:`create` to make
    the tables under a root folder."""

    def __init__(self, spark: SparkSession, listing: DataFrame, landed_table: str, runs_table: str, stocks: str,
                 errors_table: str, quarantine_table: str, keyed: str | None = None, seed: str | None = None):
        self.spark = spark
        self.listing = listing
        self.landed_table = landed_table
        self.runs_table = runs_table
        self.stocks = stocks
        self.errors_table = errors_table
        self.quarantine_table = quarantine_table
        self.keyed = keyed
        self.seed = seed

    @classmethod
    def create(cls, spark: SparkSession, listing: DataFrame, root: str, prefix: str,
               keyed_from: DataFrame | None = None) -> "RunIngest":
        """Create the landed, runs, stocks, errors and quarantine tables (and, with
        ``keyed_from``, a seed table that holds it and a keyed table that starts
        from it) named ``<prefix>_<role>`` under ``root``, if absent."""
        def table(role: str, schema) -> str:
            name = f"{prefix}_{role}"
            if not spark.catalog.tableExists(name):
                stocks_table.new_table(spark, name, root, schema)
            return name

        keyed = seed = None
        if keyed_from is not None:
            seed, keyed = table("seed", STOCKS), table("keyed", STOCKS)
            stocks_table.append(keyed_from, seed, commit_id="seed")
            stocks_table.append(stocks_table.read_table(spark, seed), keyed, commit_id="seed")
        return cls(
            spark, listing, table("landed", PRICE_RESPONSES), table("runs", RUN_FIRST_REQUESTS), table("stocks", STOCKS),
            table("errors", FETCH_ERRORS), table("quarantine", PAYLOAD_QUARANTINE), keyed, seed,
        )

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, note each run's earliest request in it, and
        ingest the runs that are closed."""
        commit = f"batch-{batch_id}"
        stocks_table.append(batch, self.landed_table, commit_id=commit)
        firsts = batch.groupBy("run_id").agg(F.min("requested_at").alias("first_request"))
        stocks_table.append(firsts, self.runs_table, commit_id=commit)
        self.ingest_closed(close_all=False)

    def ingest_closed(self, close_all: bool) -> None:
        """Ingest every closed run: all but the newest, or all of them once
        the source is drained.  Finished runs are skipped on their commits."""
        specs = I.run_specs(stocks_table.read_table(self.spark, self.runs_table))
        landed = stocks_table.read_table(self.spark, self.landed_table)
        done = {t: stocks_table.commits(self.spark, t) for t in (self.errors_table, self.quarantine_table, self.stocks)}
        begun = {c.rsplit("-", 1)[0] for c in done[self.stocks]}
        closed = [s for s in specs if close_all or s != specs[-1] or f"run-{s.run_id}" in begun]
        for spec in closed:
            pending = {t: ids for t, ids in done.items() if spec.commit_id not in ids}
            if pending:
                self.ingest(landed, spec, pending)
        if self.keyed is not None:
            self.merge(landed, closed)

    def ingest(self, landed: DataFrame, spec: I.RunSpec, pending: dict[str, set[str]]) -> None:
        """Write what one run gives to the ``pending`` tables, whose commits are
        given.  If more of a run landed after it was ingested, its new rows take
        the place of the earlier ones."""
        run = landed.filter(F.col("run_id") == spec.run_id)
        status = I.ingest_status(self.listing, run, spec).cache()
        outputs = {
            self.errors_table: lambda: I.fetch_errors(status).withColumn("run_id", F.lit(spec.run_id).cast("long")),
            self.quarantine_table: lambda: payload_quarantine(run),
            self.stocks: lambda: I.ingest_rows(self.listing, run, spec, status),
        }
        for table, commits in pending.items():
            earlier = {c for c in commits if c.startswith(f"run-{spec.run_id}-")}
            stocks_table.supersede({spec.commit_id: outputs[table]()}, table, earlier)
        status.unpersist()

    def merge(self, landed: DataFrame, closed: list[I.RunSpec]) -> None:
        """Merge the runs that the keyed table lacks, in the order of their ids.
        If it holds a later run, or an earlier part of one of them, all runs are
        merged anew into the seed.  Readers see all of it or none."""
        merged = {c for c in stocks_table.commits(self.spark, self.keyed) if c.startswith("run-")}
        ready = list(takewhile(lambda s: s.commit_id in merged, closed))
        anew = len(ready) < len(merged)
        lacking = closed if anew else closed[len(ready):]
        if not lacking:
            return
        target = stocks_table.read_table(self.spark, self.seed if anew else self.keyed)
        rows = [I.ingest_rows(self.listing, landed.filter(F.col("run_id") == s.run_id), s) for s in lacking]
        stocks_table.replace(I.upsert(target, *rows), self.keyed, sort_by=["code", "datetime"],
                             holds={"seed", *(s.commit_id for s in closed)})


def start_response_ingest(spark: SparkSession, source: str, ingest: RunIngest, checkpoint: str,
                          files_per_batch: int | None = 1) -> StreamingQuery:
    """Start landing responses from ``source``; closed runs are ingested as
    newer runs arrive.  Call ``ingest.ingest_closed(close_all=True)`` once the
    source is drained to close the last run."""
    return (
        response_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest.land)
        .start()
    )
