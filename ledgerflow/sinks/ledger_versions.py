"""A ledger that moves on: numbered versions, each published whole or not at all.

The ledger lives in a folder of its own. Bookings are written below ``data``
into new folders that never change afterwards. A version is a small file that
names the folders it consists of; it is published by renaming a folder to the
version's number, which succeeds for one writer only. A writer that comes second
finds the number taken, merges again with the version published meanwhile and
tries the next number, so no writer's bookings get lost. Readers keep the
version they opened, since its folders stay.

Each folder's files hold ranges of accounts and days, and a table beside it says
which. A merge asks it for the files that can hold a booking of the new exports
and reads no others.

The file system must rename folders at once, as HDFS and local disks do. An
object store without that needs a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import merge as M

# Folders of one version; the merge that reaches this number writes the ledger anew in one.
MOST_PARTS = 16
# Up to so many account-months of new bookings are sent to all tasks that read stored ones.
MOST_MONTHS = 2_000_000
# Accounts are told apart by one of so many numbers in the tables that say where bookings are.
ACCOUNT_GROUPS = 4096
# Beyond this number of files to read for a merge, the version is read whole.
MOST_FILES = 10_000


def _account_group():
    return F.pmod(F.xxhash64(*S.ACCOUNT), F.lit(ACCOUNT_GROUPS)).cast("int")


def _account_month():
    return F.xxhash64(*S.ACCOUNT, F.trunc("booking_date", "month"))


def in_ranges(rows: DataFrame, number: int = 0) -> DataFrame:
    """So many rows in ranges of account group (``accounts``) and day, as the ledger's files hold them."""
    return M.dealt(rows.withColumn("accounts", _account_group()), ["accounts", "booking_date"], number)


def first_copies(rows: DataFrame, number: int = 0) -> DataFrame:
    """The copy of every booking that a merge keeps, in ranges of account and day.

    Copies share account and day, so each range has them together and the rows move once.
    """
    return M.deduplicate(in_ranges(rows, number), ["accounts", *M.SAME_BOOKING], M.survivor_order()).drop("accounts")


@dataclass
class Version:
    """A published ledger: its folders, the one its run added, what it was published for, and figures of the run."""

    number: int
    parts: list[str]
    added: str | None = None
    label: str | None = None
    figures: dict[str, int] = field(default_factory=dict)
    withdrawn: list[str] = field(default_factory=list)  # folders naming export files that merges skip


class LedgerVersions:
    """The versions of one ledger below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ reading

    def _numbers(self) -> list[int]:
        folder = self._path(f"{self.root}/versions")
        return sorted(int(s.getPath().getName()) for s in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def version(self, number: int) -> Version:
        """One published version."""
        folder = self._path(f"{self.root}/versions/{number:08d}")
        # what a writer that came second left behind are folders
        file = next(s.getPath() for s in self._files.listStatus(folder) if s.isFile() and not s.getPath().getName().startswith("."))
        stream = self._files.open(file)
        try:
            return Version(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def latest(self) -> Version | None:
        """The current version, or None before the first."""
        numbers = self._numbers()
        return self.version(numbers[-1]) if numbers else None

    def labelled(self, label: str) -> Version | None:
        """The version published under a label, if any."""
        return next((v for n in reversed(self._numbers()) if (v := self.version(n)).label == label), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """The bookings of a version, by default the current one; none before the first."""
        version = version or self.latest()
        if version is None or not version.parts:
            return self.spark.createDataFrame([], S.LEDGER_SCHEMA)
        return self.spark.read.schema(S.LEDGER_SCHEMA).parquet(*version.parts)

    # ------------------------------------------------------------ writing

    def write_part(self, rows: DataFrame) -> tuple[str, int]:
        """Rows written to a new folder, and their number; they belong to no version yet."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path, self.spark.read.parquet(path).count()

    def write_bookings(self, rows: DataFrame) -> tuple[str, int]:
        """As :meth:`write_part`, for rows in ranges of account and day, with the table that says which file holds what."""
        path, number = self.write_part(rows)
        days = [F.min("booking_date").alias("first_day"), F.max("booking_date").alias("last_day")]
        held = self.spark.read.parquet(path).groupBy(C.restored_path("_metadata.file_path").alias("path"), _account_group().alias("accounts")).agg(*days)
        held.write.parquet(f"{path}-places")
        return path, number

    def files_for(self, bookings: DataFrame, version: Version) -> list[str] | None:
        """The files of a version that can hold any of these bookings; None where they are too many to list."""
        asked = bookings.groupBy(_account_group().alias("accounts")).agg(F.min("booking_date").alias("from_day"), F.max("booking_date").alias("to_day"))
        places = self.spark.read.parquet(*[f"{part}-places" for part in version.parts])
        met = places.join(F.broadcast(asked), "accounts").filter("first_day <= to_day and last_day >= from_day")  # at most ACCOUNT_GROUPS rows
        paths = [r.path for r in met.select("path").distinct().limit(MOST_FILES + 1).collect()]
        return paths if len(paths) <= MOST_FILES else None

    def _publish(self, version: Version) -> bool:
        """Publishes a version under its number unless another writer was first."""
        name = uuid.uuid4().hex
        pending, target = f"{self.root}/pending-{name}", f"{self.root}/versions/{version.number:08d}"
        self._files.mkdirs(self._path(f"{self.root}/versions"))
        stream = self._files.create(self._path(f"{pending}/{name}.json"), False)
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
        stream.close()
        if self._files.exists(self._path(target)):
            return False
        self._files.rename(self._path(pending), self._path(target))
        # where the number was taken in between, the folder was refused or moved into the other's
        return self._files.exists(self._path(f"{target}/{name}.json"))

    def move_on(self, build: Callable[[Version | None], Version | None], label: str | None = None) -> Version | None:
        """Publishes what ``build`` makes of the current version, again until no other writer interferes.

        ``build`` returns the new version (its number and label are set here),
        or None to leave the ledger as it is. Under a label one version is
        published at most; a repeated call returns it.
        """
        while True:
            if label is not None and (done := self.labelled(label)) is not None:
                return done
            current = self.latest()
            new = build(current)
            if new is None:
                return current
            new.number, new.label = (current.number if current else 0) + 1, label
            if self._publish(new):
                return new

    def merge(self, files: DataFrame, start: DataFrame | None = None, label: str | None = None) -> Version:
        """Folds bookings of export files into the current ledger and publishes the result.

        ``files`` are accepted bookings with their origin (see
        :func:`ledgerflow.sources.statements.file_bookings`), ``start`` the
        stored ledger to begin with where no version exists yet. Later merges
        write only the bookings the ledger lacks, in a folder beside the
        others: of the stored ledger only the keys in files that can hold the
        new bookings are read, and only those of their accounts and months are
        moved. Without a label, a merge that adds nothing publishes nothing.

        Figures: rows_before, rows_after, added_rows, incoming_rows.
        """
        if label is not None and (done := self.labelled(label)) is not None:
            return done
        incoming, incoming_rows = self.write_part(files)
        own = self.spark.read.parquet(incoming)

        def build(current: Version | None) -> Version | None:
            if current is None:
                before = start.count() if start is not None else 0
                part, after = self.write_bookings(first_copies(M.append_files(start, own), before + incoming_rows))
                added = self.spark.read.parquet(part).filter(F.col("origin") != S.ORIGIN_LEDGER).count()
                parts = [part]
            else:
                before, parts = current.figures["rows_after"], current.parts
                wanted = own
                for skipped in current.withdrawn:
                    wanted = wanted.join(self.spark.read.parquet(skipped), "file_name", "left_anti")
                part, added = self.write_bookings(self.lacking(wanted, current))
                after = before + added
                if not added and label is None:
                    return None
                if added:
                    parts = [*parts, part]
                if len(parts) > MOST_PARTS:
                    parts = [self.write_bookings(in_ranges(self.spark.read.schema(S.LEDGER_SCHEMA).parquet(*parts), after).drop("accounts"))[0]]
            figures = {"rows_before": before, "rows_after": after, "added_rows": added, "incoming_rows": incoming_rows}
            return Version(0, parts, part, figures=figures, withdrawn=current.withdrawn if current else [])

        return self.move_on(build, label)

    def lacking(self, bookings: DataFrame, version: Version) -> DataFrame:
        """The first copy of every booking that a version does not hold, in ranges of account and day."""
        files = self.files_for(bookings, version)
        if files == []:
            return first_copies(bookings)
        stored = (self.read(version) if files is None else self.spark.read.schema(S.LEDGER_SCHEMA).parquet(*files)).select(*M.SAME_BOOKING)
        months = bookings.select(_account_month().alias("month")).distinct()
        if months.count() <= MOST_MONTHS:
            stored = stored.withColumn("month", _account_month()).join(F.broadcast(months), "month", "left_semi").drop("month")
        held = stored.withColumn("origin", F.lit(S.ORIGIN_LEDGER))
        return first_copies(bookings.unionByName(held, allowMissingColumns=True)).filter(F.col("origin") != S.ORIGIN_LEDGER)

    def replace(self, ledger: DataFrame, read: Version | None, withdrawn: DataFrame | None = None, dealt: bool = False) -> Version:
        """Publishes a corrected ledger without repeated bookings in place of the version it was made from.

        Fails when another writer has published since, whose bookings the
        correction lacks. Later merges skip the ``withdrawn`` files (file_name).
        A ledger that is ``dealt`` comes in ranges of account and day already.
        """
        part, rows = self.write_bookings(ledger if dealt else in_ranges(ledger).drop("accounts"))
        skipped = list(read.withdrawn) if read else []
        if withdrawn is not None:
            skipped.append(self.write_part(withdrawn.select("file_name"))[0])

        def build(current: Version | None) -> Version:
            if (current.number if current else 0) != (read.number if read else 0):
                raise RuntimeError("the ledger has moved on since it was read; correct the current version")
            before = read.figures["rows_after"] if read else 0
            return Version(0, [part], part, withdrawn=skipped, figures={"rows_before": before, "rows_after": rows})

        return self.move_on(build)
