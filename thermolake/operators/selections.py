"""Dashboard figures for every saved selection at once.

A saved selection has a device list and a date period. An empty or NULL list
means all devices; a period lacking an end means all days; a start after the
end selects nothing. Rather than running the dashboard once per selection on
the driver, all selections are evaluated together as joins:

* explicit device lists are exploded and equi-joined with the device summary;
* explicit periods are clamped to the data's date span, exploded into dates and
  equi-joined with the daily range;
* "everything" selections join one-row global figures, or, where every row is
  listed (rankings, series), an exploded range of blocks equi-joined with the
  globally numbered rows in blocks, which spreads evenly instead of a cross join.

The planner takes exploded selections to be as small as the table they come from, and
would send them to every executor through the driver. The joins below therefore name
their method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.numeric import round_half_away
from thermolake.operators.dashboard import _hottest_first, _temp_bucket
from thermolake.operators.keys import rank_by


# Rows that a selection of everything takes at once.
BLOCK_ROWS = 16


def _selects_all_devices() -> Column:
    return F.col("device_ids").isNull() | (F.size("device_ids") == 0)


def _selects_all_days() -> Column:
    return F.col("period_start").isNull() | F.col("period_end").isNull()


def explicit_devices(filters: DataFrame) -> DataFrame:
    """(filter_id, device_id) for each distinct non-null id of a non-empty list."""
    ids = F.array_distinct(F.filter(F.col("device_ids"), lambda x: x.isNotNull()))
    return filters.where(~_selects_all_devices()).select("filter_id", F.explode(ids).alias("device_id"))


def _one_row(df: DataFrame) -> DataFrame:
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    return F.broadcast(df.withColumn("_k", F.lit(1)))


def explicit_days(filters: DataFrame, daily: DataFrame) -> DataFrame:
    """(filter_id, reading_date) for each data day inside a period with both ends."""
    bounds = daily.agg(F.min("reading_date").alias("_dmin"), F.max("reading_date").alias("_dmax"))
    clamped = (
        filters.where(~_selects_all_days())
        .withColumn("_k", F.lit(1))
        .join(_one_row(bounds), "_k")
        .select(
            "filter_id",
            F.greatest("period_start", "_dmin").alias("_s"),
            F.least("period_end", "_dmax").alias("_e"),
        )
        .where(F.col("_s") <= F.col("_e"))
    )
    dates = clamped.select("filter_id", F.explode(F.sequence("_s", "_e")).alias("reading_date"))
    # One row per day.
    return dates.join(F.broadcast(daily), "reading_date")


def _chosen_devices(filters: DataFrame, summary: DataFrame) -> DataFrame:
    return explicit_devices(filters).join(summary.hint("merge"), "device_id")


def _all_rows_for(selectors: DataFrame, numbered: DataFrame) -> DataFrame:
    """Every row of `numbered` (with 1..N ``position``) for every selector row."""
    block = F.floor(F.col("position") / BLOCK_ROWS)
    blocks = numbered.groupBy(block.alias("_block")).agg(F.collect_list(F.struct(*numbered.columns)).alias("_rows"))
    last = numbered.agg(F.max(block).alias("_last"))
    wanted = (
        selectors.withColumn("_k", F.lit(1))
        .join(_one_row(last), "_k")
        .where(F.col("_last").isNotNull())
        .select("filter_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("_block"))
    )
    return wanted.join(blocks.hint("merge"), "_block").select("filter_id", F.inline("_rows"))


def dashboard_for_saved_filters(filters: DataFrame, summary: DataFrame, daily: DataFrame) -> DataFrame:
    """Per selection: devices selected, their mean of means, days selected and the extremes."""
    per_dev = _chosen_devices(filters, summary).groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("_nd"), round_half_away(F.avg("avg_temp"), 4).alias("_mean")
    )
    all_dev = summary.agg(
        F.count(F.lit(1)).alias("_gnd"), round_half_away(F.avg("avg_temp"), 4).alias("_gmean")
    )
    per_day = explicit_days(filters, daily).groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("_ny"), F.max("max_temp").alias("_max"), F.min("min_temp").alias("_min")
    )
    all_days = daily.agg(
        F.count(F.lit(1)).alias("_gny"), F.max("max_temp").alias("_gmax"), F.min("min_temp").alias("_gmin")
    )
    base = (
        filters.select("filter_id", _selects_all_devices().alias("_alld"), _selects_all_days().alias("_ally"))
        .withColumn("_k", F.lit(1))
        .join(_one_row(all_dev), "_k")
        .join(_one_row(all_days), "_k")
        .join(per_dev, "filter_id", "left")
        .join(per_day, "filter_id", "left")
    )
    zero = F.lit(0).cast("long")
    return base.select(
        "filter_id",
        F.when(F.col("_alld"), F.col("_gnd")).otherwise(F.coalesce("_nd", zero)).alias("n_devices"),
        F.when(F.col("_alld"), F.col("_gmean")).otherwise(F.col("_mean")).alias("mean_of_device_means"),
        F.when(F.col("_ally"), F.col("_gny")).otherwise(F.coalesce("_ny", zero)).alias("n_days"),
        F.when(F.col("_ally"), F.col("_gmax")).otherwise(F.col("_max")).alias("period_max"),
        F.when(F.col("_ally"), F.col("_gmin")).otherwise(F.col("_min")).alias("period_min"),
    )


def has_data(filters: DataFrame, summary: DataFrame, daily: DataFrame) -> DataFrame:
    """Per selection: whether its device filter and its period filter leave any row."""
    figures = dashboard_for_saved_filters(filters, summary, daily)
    return figures.select(
        "filter_id", (F.col("n_devices") > 0).alias("has_devices"), (F.col("n_days") > 0).alias("has_days")
    )


def ranking_for_saved_filters(filters: DataFrame, summary: DataFrame) -> DataFrame:
    """Per selection: its devices hottest first, with positions from 1."""
    chosen = _chosen_devices(filters, summary)
    w = Window.partitionBy("filter_id").orderBy(*_hottest_first())
    explicit = chosen.withColumn("position", F.row_number().over(w).cast("long"))
    ranking = rank_by(summary, _hottest_first(), _temp_bucket())
    everything = _all_rows_for(filters.where(_selects_all_devices()), ranking)
    cols = ["filter_id", "position", "device_id", "avg_temp", "n_readings"]
    return explicit.select(*cols).unionByName(everything.select(*cols))


def daily_series_for_saved_filters(filters: DataFrame, daily: DataFrame) -> DataFrame:
    """Per selection: the daily max, min and mean rows inside its period."""
    cols = ["filter_id", "reading_date", "max_temp", "min_temp", "avg_temp"]
    explicit = explicit_days(filters, daily).select(*cols)
    numbered = rank_by(daily, [F.col("reading_date")], F.year("reading_date"))
    everything = _all_rows_for(filters.where(_selects_all_days()), numbered).select(*cols)
    return explicit.unionByName(everything)
