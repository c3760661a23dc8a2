"""Search-interest series: choosing the current export, linking terms to coins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinscope.operators.interpolate import interpolate_linear, span_grid
from coinscope.session import checkpoint_root

SERIES_KEY = ["term", "geo"]


def latest_exports(lines: DataFrame) -> DataFrame:
    """The current export of each (term, geo): latest ``fetched_at``, ties to the
    greatest ``export_file``.

    Returns one row per (term, geo) with the chosen ``export_file`` and
    ``fetched_at``.  The aggregate is a max over a struct, so it is computed
    map-side before a small shuffle.
    """
    chosen = lines.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("fetched_at", "export_file")).alias("_pick")
    )
    return chosen.select(
        *SERIES_KEY,
        F.col("_pick.export_file").alias("export_file"),
        F.col("_pick.fetched_at").alias("fetched_at"),
    )


def current_lines(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean interest lines of each (term, geo)'s current export only.

    The current export is chosen among all exports of the raw table.
    Earlier exports are ignored entirely, including months the current one
    lacks.  ``term`` and ``geo`` are compared exactly.
    """
    keys = SERIES_KEY + ["export_file", "fetched_at"]
    return clean.join(latest_exports(raw), keys, "left_semi")


def interest_series(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per distinct (term, geo, month, interest) of the current exports."""
    return current_lines(clean, raw).select("term", "geo", "month", "interest").distinct()


def coin_interest(clean: DataFrame, raw: DataFrame, coins: DataFrame, geo: str) -> DataFrame:
    """Interest lines of each coin's search term in region ``geo``.

    A coin links to a term when ``coins.search_term`` equals it exactly.
    Coins without a term drop out.  Returns coin_id, symbol, month, interest.
    """
    in_geo = F.col("geo") == geo
    series = interest_series(clean.where(in_geo), raw.where(in_geo))
    terms = coins.where(F.col("search_term").isNotNull()).select(
        "coin_id", "symbol", F.col("search_term").alias("term")
    )
    return terms.join(series, "term").select("coin_id", "symbol", "month", "interest")


def interest_peaks(series: DataFrame) -> DataFrame:
    """Months where each (term, geo) series reaches its largest non-null value."""
    w = Window.partitionBy(*SERIES_KEY)
    return (
        series.withColumn("peak", F.max("interest").over(w))
        .where(F.col("interest") == F.col("peak"))
        .select("term", "geo", "month", "peak")
        .distinct()
    )


def monthly_values(series: DataFrame) -> DataFrame:
    """Mean of the non-null interest values per (term, geo, month)."""
    return series.groupBy(*SERIES_KEY, "month").agg(F.avg("interest").alias("interest"))


def interest_yoy_change(series: DataFrame) -> DataFrame:
    """Change of each month's value against the same month a year earlier."""
    values = monthly_values(series).where(F.col("interest").isNotNull())
    prev = values.select(
        *SERIES_KEY,
        F.add_months("month", 12).alias("month"),
        F.col("interest").alias("prev_year"),
    )
    return values.join(prev, SERIES_KEY + ["month"], "left").withColumn(
        "change", F.col("interest") - F.col("prev_year")
    )


def interest_gap_fill(series: DataFrame) -> DataFrame:
    """Fill missing or unreadable months by linear interpolation over months.

    The grid runs month by month from each series' first to last month.
    Leading gaps stay NULL, trailing gaps repeat the last value, and
    ``filled`` marks every value that did not come from a known month.
    """
    values = monthly_values(series)
    grid = span_grid(values, SERIES_KEY, "month", step="month")
    # The grid grows out of one small row a series.  A merge join deals its months
    # out anew; a broadcast would leave them all in the few tasks of those rows.
    joined = grid.join(values.hint("merge"), SERIES_KEY + ["month"], "left")
    month_index = F.year("month") * 12 + F.month("month")
    filled = interpolate_linear(
        joined.withColumn("_month_index", month_index),
        SERIES_KEY,
        "month",
        "interest",
        out_col="_filled",
        position_col="_month_index",
    )
    return filled.select(
        "term",
        "geo",
        "month",
        F.col("_filled").alias("interest"),
        F.col("interest").isNull().alias("filled"),
    )


def seasonal_parts(filled: DataFrame, min_months: int = 36) -> DataFrame:
    """Split each gap-free monthly series into trend, yearly season and the rest.

    ``trend`` is the mean of the 13 months around a month, the outer two
    weighing half, so a full year is always covered.  ``season`` is how far the
    calendar month usually lies from the trend, less the mean of all twelve.
    ``season_share`` is its part of the month's interest and ``yearly_share``
    the part of all deviations from the trend that recurs every year.

    The first and last six months have no trend.  Series under ``min_months``
    have no season.  Values within 1e-9 of 0 count as 0.
    """
    series = Window.partitionBy(*SERIES_KEY)
    in_order = series.orderBy("month")
    near, wide = in_order.rowsBetween(-5, 5), in_order.rowsBetween(-6, 6)
    same_month = Window.partitionBy(*SERIES_KEY, F.month("month"))

    def settled(value: Column) -> Column:
        return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)

    values = filled.where(F.col("interest").isNotNull()).withColumns({
        "trend": F.when(F.count("interest").over(wide) == 13, (F.sum("interest").over(near) + F.sum("interest").over(wide)) / 24),
        "_months": F.count(F.lit(1)).over(series),
    })
    away = values.withColumn("_away", F.col("interest") - F.col("trend"))
    effects = away.withColumns({"_effect": F.avg("_away").over(same_month), "_years": F.count(F.lit(1)).over(same_month)})
    long_enough = F.col("_months") >= min_months
    season = F.when(long_enough, F.col("_effect") - F.sum(F.col("_effect") / F.col("_years")).over(series) / 12)
    parts = effects.withColumn("_season", season).withColumn("_rest", F.col("_away") - F.col("_season"))
    recurring = 1 - F.sum(F.col("_rest") ** 2).over(series) / F.sum(F.col("_away") ** 2).over(series)
    varies = F.max(F.abs("_away")).over(series) > 1e-9
    return parts.select(
        *SERIES_KEY,
        "month",
        "interest",
        settled(F.col("trend")).alias("trend"),
        settled(F.col("_season")).alias("season"),
        settled(F.col("_rest")).alias("rest"),
        settled(F.when(F.col("interest") != 0, F.col("_season") / F.col("interest"))).alias("season_share"),
        settled(F.when(long_enough & varies, F.greatest(recurring, F.lit(0.0)))).alias("yearly_share"),
    )


def export_validation(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Shape checks per export file: header present, readable tokens, peak of 100."""
    per_file = clean.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("interest").isNull()).alias("bad_tokens"),
        F.max("interest").alias("max_interest"),
    )
    headers = raw.groupBy("export_file").agg(
        F.coalesce(F.max(F.trim("period") == F.lit("Month")), F.lit(False)).alias("has_header")
    )
    out = headers.join(per_file, "export_file", "left").select(
        "export_file",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_tokens", F.lit(0)).cast("bigint").alias("bad_tokens"),
        "max_interest",
        "has_header",
    )
    valid = (
        F.col("has_header")
        & (F.col("data_lines") > 0)
        & (F.col("bad_tokens") == 0)
        & F.coalesce(F.col("max_interest") == 100.0, F.lit(False))
    )
    return out.withColumn("valid", valid)


def link_scales(values: DataFrame, series: list[str], export: list[str], point: list[str], first: DataFrame) -> DataFrame:
    """``values`` with the ``factor`` that puts each export on the scale of ``first``.

    ``values`` has one ``interest`` per series, export and point.  In rounds,
    each export without a factor that shares points with the scaled ones gets
    the ratio of the sums over those points (scaled over its own), if both are
    above 0.  Exports that no chain of shared points reaches get NULL.  There
    are few exports and as many rounds as the longest chain.

    Export files compress so well that their size on disk would have whole
    tables of values broadcast, so every join is a merge join.
    """
    checkpoint_root(values.sparkSession)
    values = values.checkpoint()
    keys = series + export
    factors = first.select(*keys).distinct().withColumn("factor", F.lit(1.0)).checkpoint()
    while True:
        known = factors.hint("merge")
        scaled = (
            values.join(known, keys)
            .groupBy(*series, *point)
            .agg(F.avg(F.col("interest") * F.col("factor")).alias("_scaled"))
        )
        added = (
            values.join(known, keys, "left_anti")
            .join(scaled.hint("merge"), series + point)
            .groupBy(*keys)
            .agg(F.sum("_scaled").alias("_ref"), F.sum("interest").alias("_own"))
            .where("_ref > 0 AND _own > 0")
            .select(*keys, (F.col("_ref") / F.col("_own")).alias("factor"))
            .checkpoint()
        )
        if added.isEmpty():
            return values.join(known, keys, "left")
        factors = factors.union(added)


def rescale_exports(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Stitch all exports of each (term, geo) onto the scale of its current export.

    Every export is scaled to its own peak of 100, so exports of one term and
    region disagree on the months they share.  Older exports are linked to the
    current one by shared months, directly or through other exports (see
    :func:`link_scales`).  The stitched line takes the current export's value
    where it has one and otherwise the mean of the rescaled values.

    Output: term, geo, month, interest, exports (how many exports gave a
    value for the month) and source ('current' or 'rescaled').
    """
    keys = SERIES_KEY + ["export_file", "fetched_at"]
    values = (
        clean.where(F.col("interest").isNotNull())
        .groupBy(*keys, "month")
        .agg(F.avg("interest").alias("interest"))
    )
    chosen = latest_exports(raw)
    linked = link_scales(values, SERIES_KEY, ["export_file", "fetched_at"], ["month"], chosen).where("factor IS NOT NULL")
    scaled = linked.join(chosen.withColumn("_current", F.lit(True)).hint("merge"), keys, "left")
    own = F.when(F.col("_current"), F.col("interest"))
    return (
        scaled.groupBy(*SERIES_KEY, "month")
        .agg(
            F.coalesce(F.max(own), F.avg(F.col("interest") * F.col("factor"))).alias("interest"),
            F.count(F.lit(1)).alias("exports"),
            F.when(F.max(own).isNotNull(), F.lit("current")).otherwise(F.lit("rescaled")).alias("source"),
        )
    )


def cross_term_interest(comparisons: DataFrame) -> DataFrame:
    """Interest of every term of a region on one scale, through shared terms.

    ``comparisons`` holds clean lines of exports that compare several terms.
    The region's anchor is the term in most of its exports; the export in
    which it totals highest sets the scale, and the others are linked to it by
    the (term, month) points they share.  Points that only unlinked exports
    have get NULL.
    """
    export = ["export_file", "fetched_at"]
    values = (
        comparisons.where(F.col("interest").isNotNull())
        .select("geo", *export, "term", "month", "interest")
        .distinct()
        .groupBy("geo", *export, "term", "month")
        .agg(F.avg("interest").alias("interest"))
    )
    totals = values.groupBy("geo", *export, "term").agg(F.sum("interest").alias("_total"))
    terms = totals.groupBy("geo", "term").agg(F.count(F.lit(1)).alias("_exports"))
    anchors = terms.groupBy("geo").agg(F.min(F.struct(-F.col("_exports"), "term")).alias("_most")).select("geo", "_most.term")
    pick = F.max(F.struct("_total", "fetched_at", "export_file")).alias("_pick")
    first = totals.join(F.broadcast(anchors), ["geo", "term"]).groupBy("geo").agg(pick).select("geo", "_pick.export_file", "_pick.fetched_at")
    return (
        link_scales(values, ["geo"], export, ["term", "month"], first)
        .groupBy("geo", "term", "month")
        .agg(F.avg(F.col("interest") * F.col("factor")).alias("interest"))
    )
