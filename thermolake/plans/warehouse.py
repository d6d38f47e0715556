"""The readings table, its views, and all-or-nothing publishing.

Readers use one stable name, a view over the current version of the table. A
version lists parts: folders that hold the readings of one batch and one calendar
month and never change once written. Beside every part lie its sums per device and
day. They are the stored daily summary, and they tell which parts can hold a key.

A publish writes its parts first and then registers them as partitions in a single
catalog step; until then they are invisible. A run stopped halfway therefore
publishes nothing. A batch that adds no readings is registered as well, with an
empty part, so the list of partitions is also the record of published batches.

A change to stored rows writes only the parts it touches, in a new version that
takes over all others as they are, and then points the stable name at it, again in
a single catalog step. What a change leaves beside the table (archived rows,
replaced values) is written first and listed in the properties of the new version,
so it counts from that same step on. Parts of older versions stay on disk for
readers that still use them.

What belongs to a batch (its log entry, cleaning report, rejected lines) is kept
by batch id and counts only once the batch is registered, so it can be written
before the publish. Later changes of the table keep it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.config import DEVICE_ID_MAX_LEN, LOCATION_MAX_LEN, READINGS_TABLE, VIEW_NAMES
from thermolake.functions.actions import run_together
from thermolake.operators import rollups

READING_COLUMNS = ("id", "device_id", "noted_date", "temp", "location")
# The raw line a reading stems from; null where a caller gives none.
SOURCE_COLUMNS = ("source_file", "line_no")
BATCH_COLUMN = "load_batch"
PART_LEVELS = (BATCH_COLUMN, "reading_month")
PART_COLUMNS = (*PART_LEVELS, "written")
PART_SCHEMA = ", ".join(f"{c} string" for c in PART_COLUMNS)
ROW_SCHEMA = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string, source_file string, line_no bigint"
SUMS_SCHEMA = "device_id string, reading_date date, n bigint, s double, hi double, lo double"
LOG_SCHEMA = f"{BATCH_COLUMN} string, n_rows bigint, first_id bigint, last_id bigint"
CHANGE_PROPERTY = "thermolake.changes."
PREVIOUS_PROPERTY = "thermolake.previous"


class Part(NamedTuple):
    """The readings of one batch and month, as written by one job."""

    batch: str
    month: str
    written: str

    def folder(self, root: str, name: str) -> str:
        return f"{root}/{name}/written={self.written}/{BATCH_COLUMN}={self.batch}/reading_month={self.month}"


# The month of a part without readings.
NO_MONTH = "none"


def _rounded(expr: str, digits: int = 2) -> str:
    # Same rounding as thermolake.functions.numeric.round_half_away.
    return f"CAST(ROUND(TRY_CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def view_sql(table: str) -> dict[str, str]:
    """SELECT statements of the three views over `table`."""
    return {
        "device_summary": (
            f"SELECT device_id, {_rounded('AVG(temp)')} AS avg_temp, COUNT(*) AS n_readings "
            f"FROM {table} GROUP BY device_id"
        ),
        "hourly_profile": (
            f"SELECT CAST(HOUR(noted_date) AS INT) AS hour_of_day, COUNT(*) AS n_readings, "
            f"{_rounded('AVG(temp)')} AS avg_temp FROM {table} GROUP BY HOUR(noted_date)"
        ),
        "daily_range": (
            f"SELECT TO_DATE(noted_date) AS reading_date, {_rounded('MAX(temp)')} AS max_temp, "
            f"{_rounded('MIN(temp)')} AS min_temp, {_rounded('AVG(temp)')} AS avg_temp "
            f"FROM {table} GROUP BY TO_DATE(noted_date)"
        ),
    }


def _allowed(name: str) -> str:
    if not isinstance(name, str) or name not in VIEW_NAMES:
        raise ValueError(f"unknown view: {name!r}; allowed: {', '.join(VIEW_NAMES)}")
    return name


def new_batch() -> str:
    """The id of a batch to be published."""
    return f"b{uuid.uuid4().hex}"


def month_of(time: Column) -> Column:
    """The calendar month that a reading is stored under."""
    return F.date_format(F.to_date(time), "yyyy-MM")


class ReadingsWarehouse:
    """A database holding the readings table and its views, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"thermolake_{uuid.uuid4().hex[:10]}"
        self.table = f"{self.database}.{READINGS_TABLE}"
        # The highest id in these published batches.
        self._max_id, self._ids_of = 0, set()

    # ------------------------------------------------------------ table

    def create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def create_table(self) -> bool:
        """Create the typed table if absent; an existing table and its rows stay as they are.

        Returns True when the table was created by this call.
        """
        self.create_database()
        if self.exists():
            return False
        # An empty log and an empty part, so that later reads find their folders on any storage.
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/batch_log")
        self.spark.createDataFrame([], ROW_SCHEMA).write.mode("append").parquet(f"{self.root}/no_readings")
        self._show(self._new_version(), create=True)
        return True

    def _new_version(self, changes: dict[str, list[str]] | None = None, previous: str = "") -> str:
        """Create an empty version of the table that no reader sees yet; `changes` lists what belongs to it, by name."""
        name = f"{READINGS_TABLE}_{uuid.uuid4().hex[:12]}"
        listed = {PREVIOUS_PROPERTY: previous, **{f"{CHANGE_PROPERTY}{k}": ",".join(ids) for k, ids in (changes or {}).items()}}
        properties = ", ".join(f"'{k}' = '{v}'" for k, v in listed.items())
        self.spark.sql(
            f"""CREATE TABLE {self.database}.{name} (
                id BIGINT NOT NULL,
                device_id VARCHAR({DEVICE_ID_MAX_LEN}) NOT NULL,
                noted_date TIMESTAMP_NTZ NOT NULL,
                temp DOUBLE NOT NULL,
                location VARCHAR({LOCATION_MAX_LEN}),
                source_file STRING,
                line_no BIGINT,
                {PART_SCHEMA})
            USING parquet PARTITIONED BY ({", ".join(PART_COLUMNS)}) LOCATION '{self.root}/{name}' TBLPROPERTIES ({properties})"""
        )
        return f"{self.database}.{name}"

    def _show(self, version: str, create: bool = False) -> None:
        """Point the stable name at a version; readers see the five columns of a reading."""
        self.spark.sql(f"{'CREATE' if create else 'ALTER'} VIEW {self.table} AS SELECT {', '.join(READING_COLUMNS)} FROM {version}")

    def current_version(self) -> str:
        """The table behind the stable name."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").collect()
        return next(r.data_type for r in described if r.col_name == "View Text").split()[-1]

    def rows(self) -> DataFrame:
        """The table's rows."""
        return self.spark.table(self.table)

    def has_rows(self) -> bool:
        """Whether the table exists and holds a row; reads at most one row."""
        return self.exists() and not self.spark.table(self.table).select("id").isEmpty()

    # ------------------------------------------------------------ parts

    def parts(self) -> list[Part]:
        """The parts of the current version, from the catalog alone: a few for each batch."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.current_version()}").collect()
        return [Part(*(level.split("=", 1)[1] for level in p.partition.split("/"))) for p in partitions]

    def batches(self) -> DataFrame:
        """Ids of all published batches, from the catalog alone."""
        return self.spark.createDataFrame([(b,) for b in sorted({p.batch for p in self.parts()})], f"{BATCH_COLUMN} string")

    def _read(self, name: str, schema: str, parts: Iterable[Part]) -> DataFrame:
        paths = [p.folder(self.root, name) for p in parts if p.month != NO_MONTH]
        schema = f"{schema}, {PART_SCHEMA}"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)

    def stored_rows(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Readings with the raw line they stem from and the part they lie in; of all parts or the given ones."""
        return self._read("readings", ROW_SCHEMA, self.parts() if parts is None else parts)

    def daily_sums(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """The stored sums per part, device and day, of all parts or the given ones."""
        return self._read("daily_sums", SUMS_SCHEMA, self.parts() if parts is None else parts)

    def parts_near(self, readings: DataFrame, months: Collection[str] | None = None) -> list[Part]:
        """The parts that hold a reading of one of the given devices on the day of one of its given readings.

        Only the sums of the months in question are read, no readings. They are looked up unless given.
        """
        parts = [p for p in self.parts() if p.month != NO_MONTH]
        if parts and months is None:
            months = {r[0] for r in readings.select(month_of(F.col("noted_date"))).distinct().collect()}
        parts = [p for p in parts if p.month in months]
        if not parts:
            return []
        days = readings.select("device_id", F.to_date("noted_date").alias("reading_date")).distinct()
        return self.parts_of(days.join(self.daily_sums(parts), ["device_id", "reading_date"]))

    @staticmethod
    def parts_of(rows: DataFrame) -> list[Part]:
        """The parts that the given stored rows or sums lie in."""
        return [Part(*r) for r in rows.select(*PART_COLUMNS).distinct().collect()]

    @staticmethod
    def _checked(rows: DataFrame) -> DataFrame:
        """Readings as they are stored, with their month; missing required values and texts longer than a column allows fail."""
        missing = {c: F.lit(None).cast(t) for c, t in zip(SOURCE_COLUMNS, ("string", "bigint")) if c not in rows.columns}
        checked = {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} is required"))).otherwise(F.col(c))
            for c in ("id", "device_id", "noted_date", "temp")
        }
        for c, longest in (("device_id", DEVICE_ID_MAX_LEN), ("location", LOCATION_MAX_LEN)):
            too_long = F.raise_error(F.lit(f"{c} has more than {longest} characters"))
            checked[c] = F.when(F.char_length(c) > longest, too_long).otherwise(checked.get(c, F.col(c)))
        given = rows.withColumns(missing).select(*READING_COLUMNS, *SOURCE_COLUMNS, BATCH_COLUMN)
        return given.withColumns(checked).withColumn("reading_month", month_of(F.col("noted_date")))

    def _write_sums(self, readings: DataFrame, written: str, many: bool = False) -> None:
        sums = rollups.daily_sums(readings, by=PART_LEVELS)
        if many:
            # Otherwise every task would write a small file into every part.
            sums = sums.hint("rebalance", *PART_LEVELS)
        sums.write.partitionBy(*PART_LEVELS).parquet(f"{self.root}/daily_sums/written={written}")

    def _write(self, rows: DataFrame, many: bool = False) -> dict[Part, tuple[int, int, int]]:
        """Store readings, which carry a batch id, and their sums as new parts: for each its rows, lowest and highest id.

        `many` says that the rows are of several batches.
        """
        written = uuid.uuid4().hex
        folder = f"{self.root}/readings/written={written}"
        self._checked(rows).write.partitionBy(*PART_LEVELS).parquet(folder)
        stored = self.spark.read.schema(f"{ROW_SCHEMA}, {PART_SCHEMA}").option("basePath", f"{self.root}/readings").parquet(folder)
        sizes = stored.groupBy(*PART_COLUMNS).agg(F.count(F.lit(1)), F.min("id"), F.max("id"))
        _, found = run_together(self.spark, lambda: self._write_sums(stored, written, many), sizes.collect)
        return {Part(*r[:3]): tuple(r[3:]) for r in found}

    def _insert(self, parts: Iterable[Part], version: str) -> None:
        """Register parts in a version of the table, in one catalog step."""
        listed = [
            f"PARTITION ({', '.join(f'{c} = {v!r}' for c, v in zip(PART_COLUMNS, p))}) "
            f"LOCATION '{f'{self.root}/no_readings' if p.month == NO_MONTH else p.folder(self.root, 'readings')}'"
            for p in parts
        ]
        if listed:
            self.spark.sql(f"ALTER TABLE {version} ADD {' '.join(listed)}")

    # ------------------------------------------------------------ batches

    def write_output(self, name: str, batch: str, rows: DataFrame) -> None:
        """Store what belongs to a batch beside the table; it counts once the batch is published."""
        rows.write.parquet(f"{self.root}/{name}/{BATCH_COLUMN}={batch}")

    def write_outputs(self, name: str, rows: DataFrame) -> None:
        """The same for several batches, whose ids the rows carry."""
        # A task writes few batches.
        rows.hint("rebalance", BATCH_COLUMN).write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{self.root}/{name}")

    def read_output(self, name: str) -> DataFrame:
        """What was stored under `name` for all published batches, with their ids."""
        return self.spark.read.parquet(f"{self.root}/{name}").join(self.batches(), BATCH_COLUMN, "left_semi")

    def batch_log(self) -> DataFrame:
        """Per published batch: the readings it added, with their lowest and highest id, whatever became of them since."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/batch_log").dropDuplicates([BATCH_COLUMN])
        return log.join(self.batches(), BATCH_COLUMN, "left_semi")

    def max_id(self, parts: Iterable[Part] | None = None) -> int:
        """The highest id used so far, 0 when there is none; ids of rows that have left the table count too.

        The log is read again only if batches were published since that this object does not know of.
        `parts` are the table's, if known.
        """
        batches = {p.batch for p in (self.parts() if parts is None else parts)}
        if batches != self._ids_of:
            self._max_id, self._ids_of = self.batch_log().agg(F.max("last_id")).collect()[0][0] or 0, batches
        return self._max_id

    def publish(self, rows: DataFrame, batch: str | None = None, **outputs: DataFrame) -> str:
        """Append rows as one new batch, visible all at once or not at all; returns the batch id.

        A batch may be empty. Device ids longer than the column allows, and nulls
        in required columns, fail the write before anything is visible. `outputs` are
        what else belongs to the batch, by name, and are written beside the rows.
        """
        batch = batch or new_batch()
        others = [partial(self.write_output, name, batch, output) for name, output in outputs.items()]
        self.publish_batches(rows.withColumn(BATCH_COLUMN, F.lit(batch)), [batch], others)
        return batch

    def publish_counted(
        self, rows: DataFrame, batch: str, months: Collection[str], ids: range, others: Sequence[Callable[[], None]] = ()
    ) -> None:
        """Like `publish`, for cached rows of which the months and the ids, without gaps, are known.

        Nothing has to be read back then, so all that belongs to the batch is written at the same
        time, with `others`, which must be complete before the batch is visible.
        """
        written, given = uuid.uuid4().hex, self._checked(rows.withColumn(BATCH_COLUMN, F.lit(batch)))
        run_together(
            self.spark,
            lambda: given.write.partitionBy(*PART_LEVELS).parquet(f"{self.root}/readings/written={written}"),
            lambda: self._write_sums(given, written),
            lambda: self._write_log([(batch, len(ids), min(ids, default=None), max(ids, default=None))]),
            *others,
        )
        self._insert([Part(batch, month, written) for month in sorted(months)] or self._empty_parts([batch]), self.current_version())
        self._max_id, self._ids_of = max(self._max_id, ids.stop - 1), self._ids_of | {batch}

    def publish_batches(self, rows: DataFrame, batches: list[str], others: Sequence[Callable[[], None]] = ()) -> None:
        """Append several batches at once, whose ids the rows carry; `batches` lists them all, also those without rows.

        `others` are writes that must be complete before the batches are visible; they run at the same time.
        """
        (parts, last_id), *_ = run_together(self.spark, lambda: self._write_batches(rows, batches), *others)
        self._insert(parts, self.current_version())
        self._max_id, self._ids_of = max(self._max_id, last_id), self._ids_of | set(batches)

    def _write_batches(self, rows: DataFrame, batches: list[str]) -> tuple[list[Part], int]:
        """Store new batches and their log; returns their parts and the highest id in them."""
        parts = self._write(rows, many=len(batches) > 1)
        log = []
        for batch in batches:
            sizes = [size for part, size in parts.items() if part.batch == batch]
            log.append((batch, sum(n for n, _, _ in sizes), min((i for _, i, _ in sizes), default=None), max((i for _, _, i in sizes), default=None)))
        self._write_log(log)
        last_id = max((i for _, _, i in parts.values()), default=0)
        return [*parts, *self._empty_parts(set(batches) - {p.batch for p in parts})], last_id

    def _write_log(self, entries: list[tuple]) -> None:
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        columns = {c.split()[0]: pa.array(values, t) for c, values, t in zip(LOG_SCHEMA.split(", "), zip(*entries), types)}
        self.spark.createDataFrame(pa.table(columns)).coalesce(1).write.mode("append").parquet(f"{self.root}/batch_log")

    @staticmethod
    def _empty_parts(batches: Iterable[str]) -> list[Part]:
        return [Part(batch, NO_MONTH, NO_MONTH) for batch in batches]

    # ------------------------------------------------------------ changes

    def _properties(self, version: str) -> dict[str, str]:
        return {p.key: p.value for p in self.spark.sql(f"SHOW TBLPROPERTIES {version}").collect()}

    def _changes(self) -> dict[str, list[str]]:
        properties = self._properties(self.current_version()).items()
        return {k.removeprefix(CHANGE_PROPERTY): v.split(",") for k, v in properties if k.startswith(CHANGE_PROPERTY)}

    def read_change_output(self, name: str, schema: str, change: str | None = None) -> DataFrame:
        """What all completed changes of the table, or the given one, have left under `name`."""
        done = [c for c in self._changes().get(name, []) if change in (None, c)]
        paths = [f"{self.root}/{name}/{c}" for c in done]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace_with(
        self, change: Callable[[DataFrame], DataFrame], touched: list[Part], added: tuple[DataFrame, str] | None = None, **outputs: DataFrame
    ) -> str:
        """Replace the rows of the touched parts by `change` of them; all other parts stay as they are.

        The rows carry their raw line and batch id. `added` is a new batch, as rows
        and id, that is published in the same step. `outputs` are kept beside the
        table, by name, and count once the change is complete. Returns the change's id.

        One catalog step points the stable name at the result: readers see the old
        rows or the new ones, never a mix or nothing, and the views follow.
        """
        done, this = self._changes(), uuid.uuid4().hex
        for name, rows in outputs.items():
            rows.write.parquet(f"{self.root}/{name}/{this}")
            done[name] = [*done.get(name, []), this]
        before, gone = self.parts(), set(touched)
        parts = [p for p in before if p not in gone]
        if touched:
            # A task writes few parts, and a large part is written by several tasks.
            changed = change(self.stored_rows(touched)).withColumn("reading_month", month_of(F.col("noted_date")))
            parts += self._write(changed.hint("rebalance", *PART_LEVELS), many=len({p.batch for p in touched}) > 1)
        if added:
            parts += self._write_batches(added[0].withColumn(BATCH_COLUMN, F.lit(added[1])), [added[1]])[0]
        parts += self._empty_parts({p.batch for p in before} - {p.batch for p in parts})
        old = self.current_version()
        new = self._new_version(done, old)
        self._insert(parts, new)
        self._show(new)
        # Queries that began before the switch still read the old version; the one before it is no longer needed.
        if before_old := self._properties(old)[PREVIOUS_PROPERTY]:
            self.spark.sql(f"DROP TABLE IF EXISTS {before_old}")
        return this

    def pack(self, rows_per_part: int = 10_000_000) -> int:
        """Join small parts of the same month into one; returns how many parts were replaced.

        Readers see the same rows before, during and after it. Packed readings belong to a batch of
        their own; the batches that loaded them stay on record.
        """
        sizes = self.daily_sums().groupBy(*PART_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") < rows_per_part)
        by_month: dict[str, list[Part]] = {}
        for part in self.parts_of(sizes):
            by_month.setdefault(part.month, []).append(part)
        small = [part for parts in by_month.values() if len(parts) > 1 for part in parts]
        if small:
            packed = f"packed-{uuid.uuid4().hex}"
            self.replace_with(lambda rows: rows.withColumn(BATCH_COLUMN, F.lit(packed)), small)
        return len(small)

    # ------------------------------------------------------------ views

    def register_views(self) -> None:
        """Create or replace the three views; they are SQL over the table, not snapshots."""
        self.create_database()
        for name, sql in view_sql(self.table).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {sql}")

    def read_view(self, name: str) -> DataFrame:
        """Rows of one registered view; any name outside the three is refused."""
        return self.spark.table(f"{self.database}.{_allowed(name)}")

    def count_rows(self) -> DataFrame:
        """One row: the table's row count (the dashboard's total)."""
        return self.spark.table(self.table).agg(F.count(F.lit(1)).alias("n_readings"))


def register_stored_views(spark: SparkSession, path: str) -> None:
    """Create or replace the three views, under their own names in the current database, over readings stored at `path`.

    The views hold the path, not its content: rows appended there show up in them.
    """
    for name, sql in view_sql(f"parquet.`{path}`").items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def read_stored_view(spark: SparkSession, name: str) -> DataFrame:
    """Rows of one view of the current database; any name outside the three is refused."""
    return spark.table(_allowed(name))
