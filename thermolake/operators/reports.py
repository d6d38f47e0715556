"""What the cleaning removed, and why: reports over the raw reading log.

All reports are aggregations over one parse of the raw rows. They never collect
rows to the driver; groups that can be huge (the NULL device, a hot file)
collapse in map-side partial aggregates before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.numeric import percent
from thermolake.functions.parse import is_missing, parse_day_first, parse_temperature
from thermolake.functions.timeutil import MICROS_PER_HOUR, diff_micros
from thermolake.operators.cleaning import (
    KEY,
    STAGE_CANDIDATE,
    STAGE_DUPLICATE,
    STAGE_NULL,
    STAGE_OUTLIER,
    candidates_of,
)
from thermolake.operators.conform import project_canonical

REPORT_COLUMNS = ("n_raw", "n_null", "n_outlier", "n_duplicate", "n_valid")


def cleaning_report(parsed: DataFrame) -> DataFrame:
    """One row: raw rows, rows charged to each stage, kept rows and the yield.

    A single shuffle: rows are grouped by (stage, key) where only candidates
    carry their key, then one global aggregate counts kept keys and the rest.
    Always n_raw = n_null + n_outlier + n_duplicate + n_valid.
    """
    is_cand = F.col("stage") == STAGE_CANDIDATE
    groups = (
        parsed.select(
            "stage",
            *[F.when(is_cand, F.col(k)).alias(k) for k in KEY],
        )
        .groupBy("stage", *KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return report_from_groups(groups)


def report_from_groups(groups: DataFrame) -> DataFrame:
    """The one-row cleaning report from (stage, key, n) groups; see stage_groups."""
    is_cand = F.col("stage") == STAGE_CANDIDATE
    zero = F.lit(0).cast("long")
    totals = groups.agg(
        F.coalesce(F.sum("n"), zero).alias("n_raw"),
        F.coalesce(F.sum(F.when(F.col("stage") == STAGE_NULL, F.col("n"))), zero).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("stage") == STAGE_OUTLIER, F.col("n"))), zero).alias("n_outlier"),
        F.coalesce(F.sum(F.when(is_cand, F.col("n"))), zero).alias("_candidates"),
        F.count_if(is_cand).alias("n_valid"),
    )
    return totals.select(
        "n_raw",
        "n_null",
        "n_outlier",
        (F.col("_candidates") - F.col("n_valid")).alias("n_duplicate"),
        "n_valid",
        percent(F.col("n_valid"), F.col("n_raw")).alias("yield_pct"),
    )


def report_by(parsed: DataFrame, kept: DataFrame, by: str) -> DataFrame:
    """The cleaning report per value of `by`, where `kept` are the rows that were loaded in the end."""
    rows = parsed.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_raw"), *[F.count_if(F.col("stage") == s).alias(f"n_{s}") for s in (STAGE_NULL, STAGE_OUTLIER)]
    )
    n_valid = F.coalesce("n_valid", F.lit(0).cast("long"))
    counted = rows.join(kept.groupBy(by).agg(F.count(F.lit(1)).alias("n_valid")), by, "left").withColumn("n_valid", n_valid)
    n_duplicate = F.col("n_raw") - F.col("n_null") - F.col("n_outlier") - F.col("n_valid")
    return counted.withColumns({"n_duplicate": n_duplicate, "yield_pct": percent(F.col("n_valid"), F.col("n_raw"))}).select(by, *REPORT_COLUMNS, "yield_pct")


def _fates(groups: DataFrame, by: str, kept: Column) -> DataFrame:
    """The report per value of `by`, from counted groups of which those with `kept` hold one kept row each."""

    def charged(stage: str) -> Column:
        return F.sum(F.when(F.col("stage") == stage, F.col("n")).otherwise(0))

    totals = groups.groupBy(by).agg(
        F.sum("n").alias("n_raw"),
        charged(STAGE_NULL).alias("n_null"),
        charged(STAGE_OUTLIER).alias("n_outlier"),
        charged(STAGE_CANDIDATE).alias("_candidates"),
        F.count_if(kept).alias("n_valid"),
    )
    duplicate = (F.col("_candidates") - F.col("n_valid")).alias("n_duplicate")
    return totals.select(by, "n_raw", "n_null", "n_outlier", duplicate, "n_valid")


def cleaning_report_by_file(parsed: DataFrame) -> DataFrame:
    """The cleaning report per landed file; duplicates may have their first copy elsewhere.

    Rows are counted per (key, file) first. A key's kept row is in the first of its
    files; null and outlier rows have no key and stay apart by file.
    """
    is_cand = F.col("stage") == STAGE_CANDIDATE
    key = [F.when(is_cand, F.col(k)).alias(k) for k in KEY]
    groups = parsed.select("stage", "source_file", *key).groupBy("stage", *KEY, "source_file").agg(F.count(F.lit(1)).alias("n"))
    apart = F.when(~is_cand, F.col("source_file"))
    first = F.row_number().over(Window.partitionBy("stage", *KEY, apart).orderBy("source_file")) == 1
    return _fates(groups.withColumn("_first", first), "source_file", is_cand & F.col("_first"))


def cleaning_report_by_device(parsed: DataFrame) -> DataFrame:
    """The cleaning report per device id; rows without a device form one NULL group.

    Every key with a candidate row keeps exactly one, whichever it is.
    """
    is_cand = F.col("stage") == STAGE_CANDIDATE
    time = F.when(is_cand, F.col("noted_date")).alias("noted_date")
    groups = parsed.select("stage", "device_id", time).groupBy("stage", *KEY).agg(F.count(F.lit(1)).alias("n"))
    return _fates(groups, "device_id", is_cand)


def rejected_rows(parsed: DataFrame, kept: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Quarantine: one row per (source_file, line_no, reason) with the rows rejected.

    Columns `by`, equal in all copies of a line, are carried along.

    Lines meet the kept ones in a sorted join, and their copies are then counted in that
    order, so a task never holds its lines in a table of groups. Copies of a line are
    equal, so they share a stage. Null and outlier lines report their copies; a candidate
    line reports its copies minus the one kept.
    """
    line = ("line_no", "source_file")
    kept_lines = kept.select(*line, F.lit(1).alias("_kept"))
    joined = parsed.select(*line, "stage", *by).join(kept_lines.hint("merge"), list(line), "left")
    # The greatest text, unlike a number, is found by an aggregate over sorted rows.
    per_line = joined.groupBy(*line).agg(
        F.max("stage").alias("stage"), F.count(F.lit(1)).alias("n"), F.max("_kept").alias("_kept"), *[F.max(c).alias(c) for c in by]
    )
    is_cand = F.col("stage") == STAGE_CANDIDATE
    return per_line.select(
        "source_file",
        "line_no",
        F.when(is_cand, F.lit(STAGE_DUPLICATE)).otherwise(F.col("stage")).alias("reason"),
        (F.col("n") - F.coalesce("_kept", F.lit(0))).cast("long").alias("n_rows"),
        *by,
    ).where(F.col("n_rows") > 0)


def quarantine_by_reason_and_day(raw: DataFrame, parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Rejected raw rows per landing day (date of the file's arrival) and reason.

    Shows exporter health over time: a day with many null rejections points
    at a broken exporter, many duplicates at re-sent files. n_files counts the
    files of that day with such rows. The per-file arrival table has one row
    per file and joins the per-line quarantine on the file name.
    """
    arrivals = raw.groupBy("source_file").agg(F.to_date(F.max("arrived_at")).alias("landing_date"))
    rejected = rejected_rows(parsed, kept)
    return (
        rejected.join(arrivals, "source_file")
        .groupBy("landing_date", "reason")
        .agg(F.sum("n_rows").alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
    )


def _cause(field: str, missing, bad):
    return F.struct(F.lit(field).alias("field"), missing.alias("n_missing"), bad.alias("n_unparseable"))


def null_cause_counts(raw: DataFrame) -> DataFrame:
    """Per required field: values missing, and values present that do not parse.

    One aggregate over the raw rows, unpivoted to one row per field.
    """
    c = project_canonical(raw)
    dev, ts, temp = F.col("device_id"), F.col("noted_date"), F.col("temp")
    agg = c.agg(
        F.count_if(is_missing(dev)).alias("device_id_missing"),
        F.count_if(is_missing(ts)).alias("noted_date_missing"),
        F.count_if(~is_missing(ts) & parse_day_first(ts).isNull()).alias("noted_date_bad"),
        F.count_if(is_missing(temp)).alias("temp_missing"),
        F.count_if(~is_missing(temp) & parse_temperature(temp).isNull()).alias("temp_bad"),
    )
    return agg.select(
        F.inline(
            F.array(
                _cause("device_id", F.col("device_id_missing"), F.lit(0).cast("long")),
                _cause("noted_date", F.col("noted_date_missing"), F.col("noted_date_bad")),
                _cause("temp", F.col("temp_missing"), F.col("temp_bad")),
            )
        )
    )


def duplicate_conflicts(parsed: DataFrame) -> DataFrame:
    """Keys held by two or more candidate rows: do the copies disagree, which one stayed."""
    # Equal copies are combined first, so few rows per key are left to compare.
    values = candidates_of(parsed).groupBy(*KEY, "temp", "location").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "line_no")).alias("_line")
    )
    agg = values.groupBy(*KEY).agg(
        F.sum("n").alias("n_rows"),
        F.size(F.collect_set("temp")).cast("long").alias("n_temps"),
        F.size(F.collect_set(F.coalesce("location", F.lit("")))).cast("long").alias("n_locations"),
        F.min(F.struct("_line.source_file", "_line.line_no", "temp")).alias("_kept"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        *KEY,
        "n_rows",
        "n_temps",
        "n_locations",
        F.col("_kept.source_file").alias("kept_source_file"),
        F.col("_kept.line_no").alias("kept_line_no"),
        F.col("_kept.temp").alias("kept_temp"),
    )


def arrival_lag_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file: how long after its readings it arrived, in hours.

    max_lag_hours uses the earliest reading, min_lag_hours the latest; both are
    negative when a reading claims a time after the file landed.
    """
    ts = parse_day_first(F.col("noted_date"))
    per_file = raw.groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(ts).alias("n_timed"),
        F.min(ts).alias("first_noted"),
        F.max(ts).alias("last_noted"),
    )

    def hours(a: str, b: str):
        return diff_micros(F.col(a), F.col(b)) / F.lit(float(MICROS_PER_HOUR))

    return per_file.select(
        "source_file",
        "arrived_at",
        "n_rows",
        "n_timed",
        "first_noted",
        "last_noted",
        hours("arrived_at", "first_noted").alias("max_lag_hours"),
        hours("arrived_at", "last_noted").alias("min_lag_hours"),
    )
