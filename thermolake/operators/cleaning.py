"""The cleaning stages of the load job, as DataFrame transformations.

A raw row meets the first stage that rejects it, in this fixed order:

1. ``null``: device, time or temperature missing or unparseable;
2. ``outlier``: temperature outside [lo, hi] (infinities included);
3. ``duplicate``: an earlier row in file order that passed stages 1-2 has the
   same device and parsed time.

Every other row is kept. Locations other than exactly In/Out become NULL; that
never rejects a row.

Deduplication is an aggregation, not a window: each (device, time) key keeps the
minimum of ``struct(order columns..., values...)``. The aggregate is computed
partially on the map side, so a key repeated millions of times (a re-sent file,
a stuck sensor) collapses before the shuffle instead of landing whole in one
task, and the kept row never depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.config import ALLOWED_LOCATIONS, TEMP_MAX, TEMP_MIN
from thermolake.functions.parse import TIME_NOTATIONS, normalize_location, parse_day_first, parse_temperature, parse_time, present
from thermolake.operators.conform import ORDER_COLUMNS, project_canonical

KEY = ("device_id", "noted_date")
STAGE_NULL = "null"
STAGE_OUTLIER = "outlier"
STAGE_DUPLICATE = "duplicate"
STAGE_CANDIDATE = "candidate"
STAGE_KEPT = "kept"


def parse_fields(
    canonical: DataFrame,
    allowed_locations: Sequence[str] = ALLOWED_LOCATIONS,
) -> DataFrame:
    """Type the four canonical text columns; other columns pass through.

    device_id is the text verbatim unless it is a missing token; noted_date is a
    day-first wall-clock time; temp a plain decimal number or infinity;
    location is kept only when it is exactly an allowed value.
    """
    return canonical.withColumns(
        {
            "device_id": present(F.col("device_id")),
            "noted_date": parse_day_first(F.col("noted_date")),
            "temp": parse_temperature(F.col("temp")),
            "location": normalize_location(F.col("location"), allowed_locations),
        }
    )


def _incomplete() -> Column:
    return F.col("device_id").isNull() | F.col("noted_date").isNull() | F.col("temp").isNull()


def stage_expr(lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> Column:
    """The first of the null and outlier stages that rejects a parsed row."""
    return (
        F.when(_incomplete(), F.lit(STAGE_NULL))
        .when(~F.col("temp").between(lo, hi), F.lit(STAGE_OUTLIER))
        .otherwise(F.lit(STAGE_CANDIDATE))
    )


def parse_raw(raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX, keep: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Conform and parse raw rows, adding the ``stage`` of the first two checks; columns `keep` pass through."""
    return parse_fields(project_canonical(raw, keep)).withColumn("stage", stage_expr(lo, hi))


def drop_null_required(parsed: DataFrame) -> DataFrame:
    """First stage: keep rows whose device, time and temperature are all present."""
    return parsed.dropna(subset=["device_id", "noted_date", "temp"])


def filter_valid_range(df: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> DataFrame:
    """Second stage: keep lo <= temp <= hi, both bounds inclusive; infinities go."""
    return df.where(F.col("temp").between(lo, hi))


def dedup_keep_first(
    candidates: DataFrame,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER_COLUMNS,
    values: Sequence[str] = ("temp", "location"),
) -> DataFrame:
    """Last stage: one row per key, the first in `order`.

    Returns the key, the values and the order columns of the kept row, plus
    ``n_rows``, the number of candidate rows that shared the key.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_first")
    agg = candidates.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *keys,
        *[F.col(f"_first.{c}").alias(c) for c in values],
        *[F.col(f"_first.{c}").alias(c) for c in order],
        "n_rows",
    )


def candidates_of(parsed: DataFrame) -> DataFrame:
    """Rows that passed the null and outlier stages."""
    return parsed.where(F.col("stage") == STAGE_CANDIDATE)


def kept_rows(raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> DataFrame:
    """The kept rows of the whole cleaning: one per (device, time), first in file order."""
    return kept_from_groups(stage_groups(parse_raw(raw, lo, hi)))


def stage_groups(parsed: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One aggregate that yields both the kept rows (the first in `order`) and the report counts.

    Rows are grouped by (stage, key) where only candidates carry their key, so
    null and outlier rows collapse into two groups while every candidate key
    keeps its first row in file order and its row count. Under task retries the
    counts stay exact, since they are data, not accumulators.

    Candidates are picked after the aggregate through an aggregated flag: a
    filter on the stage itself would be pushed below the parse projection and
    evaluate every parsing expression a second time.
    """
    is_cand = F.col("stage") == STAGE_CANDIDATE
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("temp"), F.col("location")))
    return (
        parsed.select(
            "stage", *[F.when(is_cand, F.col(k)).alias(k) for k in KEY], *order, "temp", "location"
        )
        # Rows are sorted for this aggregate: the time, which differs most, decides most comparisons at once.
        .groupBy("noted_date", "device_id", "stage")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n"), F.max(is_cand).alias("_cand"))
    )


def kept_from_groups(groups: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The kept rows (key, temp, location, order columns) of :func:`stage_groups`."""
    return groups.where(F.col("_cand")).select(
        *KEY, *[F.col(f"_first.{c}").alias(c) for c in ("temp", "location", *order)]
    )


def latest_versions(parsed: DataFrame) -> DataFrame:
    """The current version of every (device, time): the candidate row that arrived last.

    Of rows with one arrival time the greatest file name counts, then the first
    line. Returns the key, arrived_at, source_file, line_no, temp and location.
    """
    version = F.struct("arrived_at", "source_file", (-F.col("line_no")).alias("_up"), "temp", "location")
    # As in stage_groups, candidates are picked after the aggregate, and the time decides most comparisons.
    latest = F.max(F.when(F.col("stage") == STAGE_CANDIDATE, version)).alias("_latest")
    found = parsed.groupBy("noted_date", "device_id").agg(latest).where(F.col("_latest").isNotNull())
    line = (-F.col("_latest._up")).alias("line_no")
    return found.select(*KEY, line, *[F.col(f"_latest.{c}").alias(c) for c in ("arrived_at", "source_file", "temp", "location")])


def rows_in_other_notation(raw: DataFrame, lo: float = TEMP_MIN, hi: float = TEMP_MAX) -> DataFrame:
    """Candidate rows among those the null stage rejects, once more notations are read.

    Times may also be year first and end in seconds, and temperatures may have a decimal comma.
    """
    canonical = project_canonical(raw).withColumns({"_time": F.col("noted_date"), "_temp": F.col("temp")})
    # Most rows end here, so the filter asks for no more than the null stage does.
    again = parse_fields(canonical).where(_incomplete()).withColumns(
        {"noted_date": parse_time(F.col("_time"), TIME_NOTATIONS), "temp": parse_temperature(F.translate("_temp", ",", "."))}
    )
    return again.withColumn("stage", stage_expr(lo, hi)).where(F.col("stage") == STAGE_CANDIDATE).drop("_time", "_temp")
