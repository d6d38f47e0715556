"""Audits and repairs of the stored readings table.

Rules the load job guarantees: one row per (device, time), temperatures in
range, locations exactly In/Out or NULL, device ids of at most 50 characters,
and no missing required field. Other writers can break them; these operators
find and fix that. All work is aggregation keyed by (device, time), combined
map-side, so a key repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.config import ALLOWED_LOCATIONS, DEVICE_ID_MAX_LEN, TEMP_MAX, TEMP_MIN
from thermolake.functions.parse import normalize_location

KEY = ("device_id", "noted_date")
RULES = ("repeated_key", "out_of_range", "bad_location", "long_device_id", "missing_required")


def check_readings_table(readings: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> DataFrame:
    """Five rows, one per rule: rows breaking it and distinct (device, time) keys among them."""
    t = F.col("temp")
    flags = {
        "out_of_range": t.isNull() | F.isnan(t) | (t < lo) | (t > hi),
        "bad_location": F.col("location").isNotNull() & ~F.col("location").isin(list(ALLOWED_LOCATIONS)),
        "long_device_id": F.char_length("device_id") > DEVICE_ID_MAX_LEN,
        "missing_required": F.col("id").isNull() | F.col("device_id").isNull() | F.col("noted_date").isNull() | t.isNull(),
    }
    per_key = readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()],
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("repeated_key_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_key_keys"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(f"{name}_rows") for name in flags],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_keys") for name in flags],
    )
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_rows").alias("n_rows"), F.col(f"{r}_keys").alias("n_keys"))
        for r in RULES
    ]
    return totals.select(F.inline(F.array(*rows)))


def rows_to_remove(readings: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> DataFrame:
    """The readings that must go for the table to meet the load rules again.

    Out-of-range rows go first (they never claim a key); of the rest, each
    (device, time) keeps its smallest id. Only keys with several rows are joined back.
    """
    in_range = F.coalesce(F.col("temp").between(lo, hi), F.lit(False))
    repeated = readings.where(in_range).groupBy(*KEY).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = readings.where(in_range).join(repeated, list(KEY)).where(F.col("id") > F.col("_first"))
    return readings.where(~in_range).unionByName(later.drop("_first", "_n"))


def device_id_variants(readings: DataFrame) -> DataFrame:
    """Device ids that differ only in case or outer white space.

    Readings are first counted per exact id (a partial aggregate), so the
    grouping by normal form only sees one row per distinct id.
    """
    per_id = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(F.regexp_replace(F.col("device_id"), r"(?U)^\s+|\s+$", ""))
    grouped = per_id.groupBy(normal.alias("normal_id")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("device_id")).alias("variants"),
        F.sum("n").alias("n_readings"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def compare_with_log(kept: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per (device, time) of the kept log rows or the table, with how the two agree.

    `state` is missing (only in the log), extra (only in the table), equal (some
    table row has the log row's temperature and location) or differing. Log rows
    carry their source file and line.
    """
    stored = readings.groupBy(*KEY, "temp", "location").agg(F.lit(True).alias("stored"))
    logged = kept.select(*KEY, F.struct("temp", "location").alias("logged"), "source_file", "line_no")
    both = logged.join(stored, list(KEY), "full").withColumn("same", F.struct("temp", "location").eqNullSafe(F.col("logged")))
    # The log has one row per key, so the groups only hold the table's versions of a key.
    keys = both.groupBy(*KEY).agg(
        F.max("source_file").alias("source_file"), F.max("line_no").alias("line_no"),
        F.max("stored").alias("stored"), F.max("same").alias("same"),
    )
    state = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("source_file").isNull(), "extra")
        .when(F.col("same"), "equal").otherwise("differing")
    )
    return keys.select(*KEY, "source_file", "line_no", state.alias("state"))


def agreement_by_day(compared: DataFrame) -> DataFrame:
    """Per calendar day, the keys of log and table, and how many agree, differ or stand on one side only."""
    def n(*states: str) -> Column:
        return F.count_if(F.col("state").isin(*states))

    return compared.groupBy(F.to_date("noted_date").alias("reading_date")).agg(
        n("equal", "differing", "missing").alias("n_log"), n("equal", "differing", "extra").alias("n_table"),
        n("equal").alias("n_equal"), n("differing").alias("n_differing"), n("missing").alias("n_missing"), n("extra").alias("n_extra"),
    )
