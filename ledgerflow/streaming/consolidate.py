"""Continuous consolidation of export files as they land.

Arriving export files are read with Structured Streaming from a landing
folder of Parquet files holding their raw lines (file_name, line_no, line,
received_at); each export file's lines land together, in arrival order. Every
micro-batch is folded into the ledger by ``foreachBatch``:

1. the batch's files are parsed exactly like batch ingest (framing, header
   check, field checks), rejected files and lines are quarantined;
2. files are ranked by arrival (received_at, then file_name) after all files
   of earlier batches;
3. a booking survives when no row of the ledger state (stored rows and rows
   added by earlier batches) is the same booking and it is the first copy in
   the batch by arrival rank, then line_no.

The ledger state lives in tables, not in a streaming state store, and there
is no watermark: a booking of any age is still merged and still reopens its
day's totals. Each batch commits all its outputs under its batch id, only
once: a replayed batch (after a restart) finds its committed outputs and
skips them, and the stream checkpoint records which files were read.

Every MERGED_BATCHES batches their tables are written together as one, and as
many of those as one again, so a batch reads a number of tables that grows with
the logarithm of the stream's age. The smaller tables stay for readers that
have opened them; nothing new reads them.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import categorize as CAT, merge as M, reports as REP
from ledgerflow.plans.jobs import finished_attempt, stage
from ledgerflow.sources import statements as ST

A = S.ACCOUNT

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Bookings that a batch added; given for reading, since a batch may add none.
ADDED_SCHEMA = T.StructType(
    [*S.LEDGER_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("arrival_rank", T.LongType()), T.StructField("bucket", T.IntegerType())]
)

OUTPUTS = ["added", "rejected_lines", "rejected_files", "file_quality", "daily_deltas", "categorized"]

# The state (keys of stored and added bookings) is laid out by account
# bucket, so a batch reads only the buckets of the accounts it touches; about
# one bucket per STATE_BUCKET_BYTES of stored ledger, at most MAX_BUCKETS.
STATE_BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 4096

# So many neighbouring tables of an output are written together as one.
MERGED_BATCHES = 16


def account_bucket(buckets: int):
    return F.pmod(F.xxhash64(*A), F.lit(buckets)).cast("int")


def in_buckets(rows: DataFrame, number: int = 0) -> DataFrame:
    """So many rows dealt by bucket and booking day for writing, so that a large bucket is written by several tasks."""
    return M.dealt(rows, ["bucket", "booking_date"], number)


def of_same_days(state: DataFrame, bookings: DataFrame) -> DataFrame:
    """Rows of the accounts and days of some bookings, which hold all their copies.

    An account alone would be too coarse: one may have a large share of all
    rows, which would then meet in one task.
    """
    day = [*A, "booking_date"]
    return M.key_join(state, bookings.select(*day).distinct(), day, "left_semi")


def state_buckets(stored: DataFrame) -> int:
    """Bucket count for the stored ledger, from its size statistics (no job)."""
    size = int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(1, min(MAX_BUCKETS, size // STATE_BUCKET_BYTES))


def _range_name(first: int, last: int) -> str:
    """The folder of one batch's results, or of several batches' together."""
    return f"batch-{first:010d}" if first == last else f"batch-{first:010d}-{last:010d}"


def committed_tables(spark: SparkSession, out_dir: str, output: str) -> list[str]:
    """The fewest tables that hold all committed batch results of one output."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, output))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ranges = []
    for status in fs.listStatus(path):
        numbers = [int(n) for n in status.getPath().getName().split("-")[1:]]
        ranges.append((numbers[0], -numbers[-1], str(status.getPath().toString())))
    tables, covered = [], -1
    for first, last, folder in sorted(ranges):  # of those with one beginning the longest comes first
        if first > covered and (attempt := finished_attempt(spark, folder)) is not None:
            tables.append(attempt)
            covered = -last
    return tables


def _tables(spark: SparkSession, output: str, paths: list[str]) -> list[DataFrame]:
    """Each path as the (possibly bucket-partitioned) table that it is."""
    return [(spark.read.schema(ADDED_SCHEMA) if output == "added" else spark.read).parquet(p) for p in paths]


def _committed(spark: SparkSession, out_dir: str, output: str) -> DataFrame | None:
    """All committed batch results of one output, or None when there are none."""
    parts = _tables(spark, output, committed_tables(spark, out_dir, output))
    return reduce(lambda a, b: a.unionByName(b), parts) if parts else None


def merge_tables(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Writes the tables of neighbouring batches together where this batch completes a set of them."""
    width = MERGED_BATCHES
    while (batch_id + 1) % width == 0:
        first, step = batch_id + 1 - width, width // MERGED_BATCHES
        for output in OUTPUTS:
            folders = [os.path.join(out_dir, output, _range_name(n, n + step - 1)) for n in range(first, batch_id + 1, step)]
            attempts = [finished_attempt(spark, folder) for folder in folders]
            if None in attempts:
                continue  # a stream that began before tables were merged; its tables stay as they are
            partition_by = ["bucket"] if output == "added" else None

            def together() -> DataFrame:
                rows = reduce(lambda a, b: a.unionByName(b), _tables(spark, output, attempts))
                # adaptive execution sizes the files
                return in_buckets(rows, rows.count()) if partition_by else rows.repartition("file_name" if "file_name" in rows.columns else "booking_date")

            stage(spark, out_dir, f"{output}/{_range_name(first, batch_id)}", together, partition_by=partition_by)
        width *= MERGED_BATCHES


def first_stored(stored: DataFrame) -> DataFrame:
    """The stored ledger without repeated bookings, in ranges of account and day, which hold all copies of a booking."""
    return M.deduplicate(M.dealt(stored, [*A, "booking_date"], stored.count()))


def current_ledger(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """The ledger after every committed batch: stored groups plus added bookings."""
    base = first_stored(stored).select(*S.LEDGER_COLUMNS)
    added = _committed(spark, out_dir, "added")
    if added is None:
        return base
    return base.unionByName(added.select(*S.LEDGER_COLUMNS))


class BatchFolder:
    """``foreachBatch`` handler folding one micro-batch of landed files into the ledger."""

    def __init__(self, stored: DataFrame, out_dir: str, rule_versions: DataFrame | None = None, buckets: int | None = None):
        self.stored = stored
        self.out_dir = out_dir
        self.rule_versions = rule_versions
        # the layout is fixed by the first run: a restart reads it back, whatever size the ledger has by then
        spark = stored.sparkSession
        layout = stage(spark, out_dir, "layout", lambda: spark.range(1).select(F.lit(buckets or state_buckets(stored)).alias("buckets")))
        self.buckets = layout.first()["buckets"]

    @cached_property
    def stored_rows(self) -> int:
        return self.stored.count()

    def stored_keys(self, spark: SparkSession) -> DataFrame:
        """Booking keys of the stored ledger, written once partitioned by account bucket."""
        return stage(
            spark, self.out_dir, "stored_keys",
            lambda: in_buckets(self.stored.select(*M.SAME_BOOKING, account_bucket(self.buckets).alias("bucket")), self.stored_rows),
            partition_by=["bucket"],
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = _range_name(batch_id, batch_id)
        self.stored_keys(spark)
        if not all(finished_attempt(spark, os.path.join(self.out_dir, o, name)) for o in OUTPUTS):
            self._fold_kept(spark, batch, name)
        merge_tables(spark, self.out_dir, batch_id)

    def _fold_kept(self, spark: SparkSession, batch: DataFrame, name: str) -> None:
        # the batch feeds several outputs; keep it (and the file catalog)
        # for the duration of this call instead of re-reading the files
        batch = batch.persist()
        try:
            self._fold(spark, batch, name)
        finally:
            batch.unpersist()

    def _fold(self, spark: SparkSession, batch: DataFrame, name: str) -> None:
        files_before = _committed(spark, self.out_dir, "file_quality")
        offset = 0 if files_before is None else files_before.count()
        lines = batch.select("file_name", "line_no", "line")
        arrivals = batch.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        ranked = stage(
            spark, self.out_dir, f"arrivals/{name}",
            lambda: arrivals.select(
                "file_name",
                (F.lit(offset) + F.row_number().over(_arrival_window())).cast("bigint").alias("arrival_rank"),
            ),
        )
        catalog = stage(spark, self.out_dir, f"files/{name}", lambda: ST.file_catalog(lines))
        parsed = stage(spark, self.out_dir, f"parsed/{name}", lambda: ST.parse_data_lines(lines, catalog))
        bookings = ST.accepted_bookings(parsed).join(ranked, "file_name")

        # first copy within the batch by arrival, then line
        first = stage(
            spark, self.out_dir, f"first/{name}",
            lambda: M.deduplicate(bookings, M.SAME_BOOKING, [F.col("arrival_rank").asc(), F.col("line_no").asc()]),
        )
        # the ledger state: keys of stored rows and of rows added by earlier
        # batches, read only from the buckets of the accounts this batch
        # touches (at most `buckets` values) and limited to the days of its bookings
        touched = [r["bucket"] for r in first.select(account_bucket(self.buckets).alias("bucket")).distinct().collect()]
        state = self.stored_keys(spark).filter(F.col("bucket").isin(touched)).select(*M.SAME_BOOKING)
        earlier = _committed(spark, self.out_dir, "added")
        if earlier is not None:
            state = state.unionByName(earlier.filter(F.col("bucket").isin(touched)).select(*M.SAME_BOOKING))
        fresh = M.key_join(first, of_same_days(state, first), M.SAME_BOOKING, "left_anti")
        added = stage(
            spark, self.out_dir, f"added/{name}",
            lambda: in_buckets(fresh.select(*S.LEDGER_COLUMNS, "file_name", "arrival_rank", account_bucket(self.buckets).alias("bucket")), first.count()),
            partition_by=["bucket"],
        )
        stage(spark, self.out_dir, f"rejected_lines/{name}", lambda: ST.rejected(parsed))
        stage(
            spark, self.out_dir, f"rejected_files/{name}",
            lambda: catalog.filter(~F.col("header_ok")).select("file_name", "kind", *A, "field_count"),
        )
        per_file = parsed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        new_rows = added.groupBy("file_name").agg(F.count(F.lit(1)).alias("new_rows"))
        stage(
            spark, self.out_dir, f"file_quality/{name}",
            lambda: ranked.join(catalog.select("file_name", "header_ok", "kind"), "file_name", "left")
            .join(per_file, "file_name", "left")
            .join(new_rows, "file_name", "left")
            .select(
                "file_name",
                "arrival_rank",
                F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
                F.when(F.col("kind") != C.KIND_UNKNOWN, F.coalesce(F.col("data_lines"), F.lit(0))).cast("bigint").alias("data_lines"),
                F.when(F.col("header_ok"), F.coalesce(F.col("accepted"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("accepted"),
                F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint").alias("new_rows"),
            ),
        )
        stage(spark, self.out_dir, f"daily_deltas/{name}", lambda: REP.daily_totals(added))
        if self.rule_versions is not None:
            versions = self.rule_versions
            stage(
                spark, self.out_dir, f"categorized/{name}",
                lambda: CAT.categorize(
                    added.withColumn("match_text", C.match_text()), CAT.RuleConfig.from_files(versions)
                ).select("file_name", "line_no", *A, "booking_date", C.amount().alias("amount"), "category"),
            )
        else:
            stage(spark, self.out_dir, f"categorized/{name}", lambda: spark.createDataFrame([], "file_name string"))


def _arrival_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("received_at").asc(), F.col("file_name").asc())


def run_stream(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    rule_versions: DataFrame | None = None,
) -> None:
    """Process every file that has landed so far, then stop (``availableNow``).

    Run it again with the same folders to pick up files that landed since; the
    checkpoint makes sure no file is read twice and none is skipped.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(BatchFolder(stored, out_dir, rule_versions))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_totals(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """Daily control totals of the streamed ledger: stored totals plus every batch's deltas."""
    base = REP.daily_totals(first_stored(stored))
    deltas = _committed(spark, out_dir, "daily_deltas")
    both = base if deltas is None else base.unionByName(deltas.select(*base.columns))
    return both.groupBy(*A, "booking_date").agg(
        C.money_sum("debit").alias("debit"), C.money_sum("credit").alias("credit")
    )


def stream_output(spark: SparkSession, out_dir: str, output: str) -> DataFrame | None:
    """Everything one output received over all committed batches."""
    return _committed(spark, out_dir, output)
