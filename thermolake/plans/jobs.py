"""Load, append, merge, repair and publish jobs on the readings warehouse.

Cleaning is staged: one pass over the raw rows writes them parsed, each with the
stage that rejects it, and one aggregate over those gives the kept rows. Everything
after that (report, rejected lines, ids, publish) reads the staged tables, so the
raw input is scanned once, and a lost executor only re-runs tasks of the current step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.config import TEMP_MAX, TEMP_MIN
from thermolake.functions.parse import normalize_location
from thermolake.operators import cleaning, reports, rollups
from thermolake.operators.conform import project_canonical
from thermolake.operators.keys import number_sorted
from thermolake.operators.quality import rows_to_remove
from thermolake.plans.warehouse import BATCH_COLUMN, PART_COLUMNS, READING_COLUMNS, SOURCE_COLUMNS, Part, ReadingsWarehouse, new_batch
from thermolake.sources.csv_files import conform_csv_lines, header_check, read_csv_lines


# What parsed rows are ordered by, in files and in time.
PARSED_ORDER = (*cleaning.ORDER_COLUMNS, "arrived_at")
# So many parts of the table are opened without looking at their sums first.
FEW_PARTS = 32


@dataclass
class LoadResult:
    loaded: bool
    rows_before: int
    batch: str | None
    report: DataFrame | None


def number_kept_rows(kept: DataFrame, start: int = 1) -> DataFrame:
    """Ids start, start+1, ... over kept rows in file order (source_file, line_no)."""
    return number_sorted(kept, cleaning.ORDER_COLUMNS, start=start)


def clean_batch(
    warehouse: ReadingsWarehouse, raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX, refused: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Clean raw rows for a batch that is still to be published; returns its id and the kept rows.

    `refused` lists files that are not read at all (source_file, n_data, ...): their rows
    count as rejected for missing values, and the list is stored with the batch.

    The cleaning report and the rejected lines are stored under the batch id. They
    count once the batch is published, so a run stopped before that leaves no trace
    in them, and a published batch always has both.
    """
    batch = new_batch()
    staging = f"{warehouse.root}/_staging/{batch}"
    parsed = _stored(cleaning.parse_raw(raw, lo, hi, PARSED_ORDER), f"{staging}/parsed")
    groups = _stored(cleaning.stage_groups(parsed), f"{staging}/stage_groups")
    kept = cleaning.kept_from_groups(groups)
    counted = groups.select("stage", "n")
    if refused is not None:
        warehouse.write_output("refused_files", batch, refused)
        counted = counted.union(refused.select(F.lit(cleaning.STAGE_NULL), "n_data"))
    warehouse.write_output("cleaning_report", batch, reports.report_from_groups(counted))
    warehouse.write_output("quarantine", batch, reports.rejected_rows(parsed, kept))
    return batch, kept


def parsed_rows(warehouse: ReadingsWarehouse, batch: str) -> DataFrame:
    """The raw rows of a cleaned batch as :func:`clean_batch` parsed them, for jobs that go through the same log again."""
    return warehouse.spark.read.parquet(f"{warehouse.root}/_staging/{batch}/parsed")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_readings(
    warehouse: ReadingsWarehouse,
    read_raw: Callable[[], DataFrame],
    lo: float = TEMP_MIN,
    hi: float = TEMP_MAX,
) -> LoadResult:
    """The load job: create the table if absent, refresh the views, load once.

    The guard runs before the source is even opened: if the table holds any row,
    nothing is read or written. Otherwise the raw rows are cleaned, numbered
    1..N in file order after the highest id in the table, and published as one
    batch, with its cleaning report and rejected lines.
    """
    warehouse.create_table()
    warehouse.register_views()
    if warehouse.has_rows():
        return LoadResult(False, warehouse.rows().count(), None, None)
    batch, kept = clean_batch(warehouse, read_raw(), lo, hi)
    append_readings(warehouse, kept, batch)
    return LoadResult(True, 0, batch, warehouse.read_output("cleaning_report").where(F.col("load_batch") == batch).drop("load_batch"))


def load_csv_folder(warehouse: ReadingsWarehouse, folder: str, multiline: bool = False) -> LoadResult:
    """The load job over a folder of CSV files, each with its own header.

    Files whose header lacks a required column are refused before the load and listed
    beside the table, with what is missing. `multiline` allows line breaks in quoted fields.
    """
    warehouse.create_table()
    warehouse.register_views()
    if warehouse.has_rows():
        return LoadResult(False, warehouse.rows().count(), None, None)
    lines = _stored(read_csv_lines(warehouse.spark, folder, multiline), f"{warehouse.root}/_staging/{new_batch()}/lines")
    checked = _stored(header_check(lines), f"{warehouse.root}/_staging/{new_batch()}/headers")
    refused = checked.where(F.size("missing") > 0)
    # At most one row per file.
    good = lines.join(F.broadcast(refused), "source_file", "left_anti")
    batch, kept = clean_batch(warehouse, conform_csv_lines(good), refused=refused)
    append_readings(warehouse, kept, batch)
    return LoadResult(True, 0, batch, warehouse.read_output("cleaning_report").where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN))


def append_readings(warehouse: ReadingsWarehouse, kept: DataFrame, batch: str | None = None) -> str:
    """Append kept rows as one batch, ids continuing after the highest used id, in file order."""
    return warehouse.publish(number_kept_rows(kept, start=warehouse.max_id() + 1), batch)


def unknown_readings(
    warehouse: ReadingsWarehouse, kept: DataFrame, months: Collection[str] | None = None, parts: Collection[Part] | None = None
) -> DataFrame:
    """The kept rows whose (device, time) the table lacks; `months` are theirs and `parts` the table's, if known.

    Only parts of the table that hold one of these devices on one of these days are
    opened, found by their stored sums; of these, two columns are read. A few parts of
    known months are opened at once, since looking at their sums first takes longer.
    """
    near = None if months is None else [p for p in (warehouse.parts() if parts is None else parts) if p.month in months]
    if near is None or len(near) > FEW_PARTS:
        near = warehouse.parts_near(kept, months)
    existing = warehouse.stored_rows(near).select(*cleaning.KEY)
    return kept.join(existing, list(cleaning.KEY), "left_anti")


def merge_new_readings(warehouse: ReadingsWarehouse, kept: DataFrame, batch: str | None = None) -> str:
    """Insert the kept rows whose (device, time) the table lacks; existing rows stay.

    Merging the same rows again inserts nothing. The stored daily summary follows.
    """
    return append_readings(warehouse, unknown_readings(warehouse, kept), batch)


def read_daily_summary(warehouse: ReadingsWarehouse, batch: str | None = None) -> DataFrame:
    """The stored summary per device and date; n_new counts the readings that `batch` added.

    It is made of sums that are stored with the readings they cover, so table and
    summary always agree, also after repairs, corrections and archiving, and history
    is never summarised again.
    """
    return rollups.combine_daily_sums(warehouse.daily_sums(), F.col(BATCH_COLUMN) == F.lit(batch or ""))


def load_by_arrival_day(warehouse: ReadingsWarehouse, raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> None:
    """Load a log as if day by day: what landed on one calendar day is one batch, merged into the table so far.

    All days are cleaned in one pass and published in one step. Each is a batch of its
    own, with its report, rejected lines and entry in the record of loads, also if it
    added nothing.
    """
    run, order = new_batch(), ("arrival_date", *cleaning.ORDER_COLUMNS)
    warehouse.create_table()
    warehouse.register_views()
    staging = f"{warehouse.root}/_staging/{run}"
    parsed = cleaning.parse_fields(project_canonical(raw.withColumn("arrival_date", F.to_date("arrived_at")), keep=order))
    parsed = _stored(parsed.withColumn("stage", cleaning.stage_expr(lo, hi)), f"{staging}/parsed")
    kept = _stored(cleaning.kept_from_groups(cleaning.stage_groups(parsed, order), order), f"{staging}/kept")
    new = _stored(unknown_readings(warehouse, kept), f"{staging}/new")
    batch = F.concat(F.lit(f"{run}-"), F.col("arrival_date").cast("string")).alias(BATCH_COLUMN)
    report = _stored(reports.report_by(parsed, new, "arrival_date"), f"{staging}/report")
    warehouse.write_outputs("landing_days", report.select("arrival_date", batch))
    warehouse.write_outputs("cleaning_report", report.select(batch, *[c for c in report.columns if c != "arrival_date"]))
    rejected = reports.rejected_rows(parsed, new, by=["arrival_date"])
    warehouse.write_outputs("quarantine", rejected.withColumn(BATCH_COLUMN, batch).drop("arrival_date"))
    numbered = number_sorted(new, order, start=warehouse.max_id() + 1).withColumn(BATCH_COLUMN, batch)
    # One entry per calendar day.
    warehouse.publish_batches(numbered, [r[0] for r in report.select(batch).collect()])


def load_record(warehouse: ReadingsWarehouse) -> DataFrame:
    """Every batch loaded by day: what landed, what each rule removed, and the readings and ids it added."""
    report = warehouse.read_output("cleaning_report").join(warehouse.read_output("landing_days"), BATCH_COLUMN)
    counts = ("n_raw", "n_null", "n_outlier", "n_duplicate", "n_valid")
    return report.join(warehouse.batch_log(), BATCH_COLUMN).select("arrival_date", *counts, "first_id", "last_id")


ARCHIVE_SCHEMA = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"
WITHDRAWN_SCHEMA = f"{ARCHIVE_SCHEMA}, source_file string, line_no bigint"
CORRECTION_SCHEMA = (
    "id bigint, device_id string, noted_date timestamp_ntz, old_temp double, old_location string, "
    "new_temp double, new_location string, arrived_at timestamp_ntz, source_file string, line_no bigint"
)


def repair_table(warehouse: ReadingsWarehouse, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> str | None:
    """Bring the table back to the load rules in one step, rewriting only parts that break them.

    Removed readings are kept beside the table. Returns the id of the change, or None if all was well.
    """
    rows = warehouse.stored_rows()
    removed = _stored(rows_to_remove(rows, lo, hi), f"{warehouse.root}/_staging/{new_batch()}/removed")
    relocated = rows.where(F.col("location").isNotNull() & normalize_location(F.col("location")).isNull())
    touched = warehouse.parts_of(removed.select(*PART_COLUMNS).union(relocated.select(*PART_COLUMNS)))
    if not touched:
        return None

    def repaired(rows: DataFrame) -> DataFrame:
        return rows.join(removed.select("id"), "id", "left_anti").withColumn("location", normalize_location(F.col("location")))

    return warehouse.replace_with(repaired, touched, removed=removed.select(*READING_COLUMNS))


def archive_before(warehouse: ReadingsWarehouse, cutoff: dt.datetime) -> None:
    """Move readings from before `cutoff` (wall clock) out of the table into its archive.

    Archive and table change in the same catalog step, so a reading is always in
    exactly one of them. Without such readings nothing is written.
    """
    old = F.col("noted_date") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    moved = warehouse.stored_rows([p for p in warehouse.parts() if p.month <= f"{cutoff:%Y-%m}"]).where(old)
    touched = warehouse.parts_of(moved)
    if touched:
        warehouse.replace_with(lambda rows: rows.where(~old), touched, archive=moved.select(*READING_COLUMNS))


def read_with_archive(warehouse: ReadingsWarehouse) -> DataFrame:
    """All readings, of the table and of its archive, and whether they are archived."""
    archive = warehouse.read_change_output("archive", ARCHIVE_SCHEMA)
    return warehouse.rows().withColumn("archived", F.lit(False)).union(archive.withColumn("archived", F.lit(True)))


def nightly_upkeep(warehouse: ReadingsWarehouse, cutoff: dt.datetime) -> DataFrame:
    """Repair the table, archive readings from before `cutoff`, and return the stored summary of what is left.

    n_removed counts the readings of a device and day that this repair dropped.
    """
    change = repair_table(warehouse)
    archive_before(warehouse, cutoff)
    removed = warehouse.read_change_output("removed", ARCHIVE_SCHEMA, change or "")
    days = removed.groupBy("device_id", F.to_date("noted_date").alias("reading_date")).agg(F.count(F.lit(1)).alias("n_removed"))
    summary = read_daily_summary(warehouse).drop("n_new").join(days, ["device_id", "reading_date"], "left")
    return summary.withColumn("n_removed", F.coalesce("n_removed", F.lit(0).cast("long")))


def apply_corrections(
    warehouse: ReadingsWarehouse, raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX, parsed: DataFrame | None = None
) -> None:
    """Bring temperatures and locations of the table up to their latest version in the raw log.

    No reading is added or removed, and only parts with differences are rewritten.
    Replaced values are kept beside the table with the file and line that corrected
    them. Without differences nothing is written. `parsed` are the log's parsed rows, if there are any yet.
    """
    latest = cleaning.latest_versions(cleaning.parse_raw(raw, lo, hi, PARSED_ORDER) if parsed is None else parsed)
    same = F.col("old_temp").eqNullSafe(F.col("new_temp")) & F.col("old_location").eqNullSafe(F.col("new_location"))
    current = warehouse.stored_rows().drop(*SOURCE_COLUMNS).withColumnsRenamed({"temp": "old_temp", "location": "old_location"})
    found = current.join(latest.withColumnsRenamed({"temp": "new_temp", "location": "new_location"}), list(cleaning.KEY)).where(~same)
    columns = [c.split()[0] for c in CORRECTION_SCHEMA.split(", ")]
    found = _stored(found.select(*columns, *PART_COLUMNS), f"{warehouse.root}/_staging/{new_batch()}/corrections")
    touched = warehouse.parts_of(found)
    if not touched:
        return
    new = found.select("id", F.struct("new_temp", "new_location").alias("_new"))

    def corrected(rows: DataFrame) -> DataFrame:
        values = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.new_{c}")) for c in ("temp", "location")}
        return rows.join(new, "id", "left").withColumns(values).drop("_new")

    warehouse.replace_with(corrected, touched, corrections=found.select(*columns))


def reload_period(warehouse: ReadingsWarehouse, raw: DataFrame, first: dt.date, last: dt.date) -> str:
    """Replace the readings of the days `first` to `last` by what the whole raw log gives for them, in one step.

    The new readings are a batch of their own, with the cleaning report of the log.
    """
    inside = F.to_date("noted_date").between(F.lit(first), F.lit(last))
    batch, kept = clean_batch(warehouse, raw)
    months = [p for p in warehouse.parts() if f"{first:%Y-%m}" <= p.month <= f"{last:%Y-%m}"]
    touched = warehouse.parts_of(warehouse.stored_rows(months).where(inside))
    new = number_kept_rows(kept.where(inside), start=warehouse.max_id() + 1)
    warehouse.replace_with(lambda rows: rows.where(~inside), touched, (new, batch))
    return batch


def withdraw_files(warehouse: ReadingsWarehouse, raw: DataFrame, files: DataFrame, parsed: DataFrame | None = None) -> str | None:
    """Take the readings of `files` (source_file) out of the table, and let in those of other files that they displaced.

    The table then holds what the raw log gives without these files. All changes show
    at once. Withdrawn readings are listed beside the table with their file and line.
    `parsed` are the log's parsed rows, if there are any yet. Returns the id of the batch of
    displaced readings, or None if no reading is of these files.
    """
    batch = new_batch()
    # The list may itself come from the whole log, and is needed three times.
    files = _stored(files, f"{warehouse.root}/_staging/{batch}/files")
    gone = warehouse.stored_rows().join(files, "source_file", "left_semi")
    gone = _stored(gone, f"{warehouse.root}/_staging/{batch}/withdrawn")
    touched = warehouse.parts_of(gone)
    if not touched:
        return None
    others = cleaning.candidates_of(cleaning.parse_raw(raw) if parsed is None else parsed).join(files, "source_file", "left_anti")
    displaced = cleaning.dedup_keep_first(others.join(gone.select(*cleaning.KEY), list(cleaning.KEY), "left_semi"))
    new = number_kept_rows(displaced, start=warehouse.max_id() + 1)
    withdrawn = gone.select(*READING_COLUMNS, *SOURCE_COLUMNS)
    warehouse.replace_with(lambda rows: rows.join(files, "source_file", "left_anti"), touched, (new, batch), withdrawn=withdrawn)
    return batch


def recover_rejected(warehouse: ReadingsWarehouse, raw: DataFrame) -> str:
    """Add readings that were rejected only for the notation of their time or temperature; returns their batch id."""
    found = cleaning.dedup_keep_first(cleaning.rows_in_other_notation(raw)).drop("n_rows")
    batch = new_batch()
    return merge_new_readings(warehouse, _stored(found, f"{warehouse.root}/_staging/{batch}/recovered"), batch)


def read_with_first_values(warehouse: ReadingsWarehouse) -> DataFrame:
    """The table's rows beside their values as first loaded, and whether a correction changed them."""
    order = F.struct("arrived_at", "source_file", -F.col("line_no"))
    record = warehouse.read_change_output("corrections", CORRECTION_SCHEMA)
    first = record.groupBy("id").agg(F.min_by(F.struct("old_temp", "old_location"), order).alias("_first"))
    rows = warehouse.rows().join(first, "id", "left")
    for c in ("temp", "location"):
        rows = rows.withColumn(f"first_{c}", F.when(F.col("_first").isNull(), F.col(c)).otherwise(F.col(f"_first.old_{c}")))
    same = F.col("temp").eqNullSafe(F.col("first_temp")) & F.col("location").eqNullSafe(F.col("first_location"))
    return rows.select(*READING_COLUMNS, "first_temp", "first_location", (~same).alias("corrected"))


def publish_partitioned(
    spark: SparkSession, readings: DataFrame, root: str, name: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write readings into date partitions and point the view `name` at them.

    Rows are counted per date first; each date then gets ceil(rows /
    rows_per_file) writers, chosen by a hash of the id. A quiet date becomes one
    file and a busy date is split over several tasks, instead of every input
    task writing a small file into every date. Each publish writes a fresh
    folder; the view swap is a single catalog step, so readers see the previous
    content or the new one, never a mix, and a republish replaces instead of
    adding. Filters on reading_date prune folders.
    """
    folder = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    dated = readings.select(*READING_COLUMNS).withColumn("reading_date", F.to_date("noted_date"))
    per_date = dated.groupBy("reading_date").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).alias("_writers")
    )
    writer = F.pmod(F.xxhash64("id"), F.col("_writers"))
    (
        # One row per day.
        dated.join(F.broadcast(per_date), "reading_date")
        .repartition("reading_date", writer)
        .drop("_writers")
        .write.partitionBy("reading_date")
        .parquet(folder)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(name)
