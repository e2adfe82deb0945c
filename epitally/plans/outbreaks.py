"""Facility outbreaks and their overlap with county-level high-incidence spells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, isnotnull, struct, when

from epitally.operators.intervals import (
    Span,
    merge_spans,
    overlap_join,
    overlap_days,
    subtract_spans,
)
from epitally.operators.joins import join_dimension
from epitally.operators.series import series_window, run_number
from epitally.plans.county import read_counties
from epitally.plans.facilities import REPORT_ORDER
from epitally.plans.geography import COUNTY
from epitally.plans.trends import HIGH_INCIDENCE_THRESHOLD, high_incidence_spells
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

QUIET_DAYS = 14

_OUTBREAK_SPAN = Span("outbreak_start", "outbreak_end")
_SPELL_SPAN = Span("spell_start", "spell_end")
_PERIOD_SPAN = Span("start_date", "end_date")
_COUNTY_KEYS = ("state", "fips")


def outbreaks(
    days: DataFrame, quiet_days: int = QUIET_DAYS, measures: Sequence[Column] = ()
) -> DataFrame:
    """Sessionize daily facility reports into outbreaks.

    ``days`` must have one row per facility and report date. Consecutive reports at most
    ``quiet_days`` apart belong to the same outbreak.
    """
    outbreak_id = run_number(
        "report_date", series_window("facility_id", order="report_date"), quiet_days
    )
    return (
        days.withColumn("outbreak", outbreak_id)
        .groupBy("facility_id", "outbreak")
        .agg(
            expr("min(report_date) AS start_date"),
            expr("max(report_date) AS end_date"),
            expr("int(count(*)) AS report_days"),
            expr("max(cases) AS peak_cases"),
            expr("max(deaths) AS peak_deaths"),
            *measures,
        )
        .drop("outbreak")
    )


def outbreaks_with_county(
    reports: DataFrame, quiet_days: int = QUIET_DAYS
) -> DataFrame:
    """Return each outbreak with ``state`` and ``fips`` from its latest report that has both."""
    has_location = isnotnull("state") & isnotnull("fips")
    location = when(has_location, struct(*REPORT_ORDER, "state", "fips"))
    dated_reports = reports.filter("report_date IS NOT NULL").withColumn(
        "place", location
    )
    daily_reports = dated_reports.groupBy("facility_id", "report_date").agg(
        *[F.max(name).alias(name) for name in ("cases", "deaths", "place")]
    )
    outbreaks_df = outbreaks(daily_reports, quiet_days, [F.max("place").alias("place")])
    return outbreaks_df.select("*", "place.state", "place.fips").drop("place")


def outbreak_spell_overlaps(
    spark: SparkSession,
    data_dir: str,
    high_rate: float = HIGH_INCIDENCE_THRESHOLD,
    quiet_days: int = QUIET_DAYS,
) -> DataFrame:
    """Join each facility outbreak to the overlapping high-incidence spells in its county.

    ``lag_days`` is the outbreak start minus the spell start; negative if the outbreak began first.
    """
    join_inputs = _read_outbreaks(spark, data_dir, quiet_days), _read_spells(
        spark, data_dir, high_rate
    )
    return overlap_join(*join_inputs, _COUNTY_KEYS, _OUTBREAK_SPAN, _SPELL_SPAN).select(
        "facility_id",
        *_OUTBREAK_SPAN,
        "peak_cases",
        *COUNTY,
        "fips",
        *_SPELL_SPAN,
        "peak_rate",
        overlap_days(_OUTBREAK_SPAN, _SPELL_SPAN).alias("overlap_days"),
        datediff(_OUTBREAK_SPAN.start, _SPELL_SPAN.start).alias("lag_days"),
    )


def outbreaks_outside_spells(
    spark: SparkSession,
    data_dir: str,
    high_rate: float = HIGH_INCIDENCE_THRESHOLD,
    quiet_days: int = QUIET_DAYS,
) -> DataFrame:
    """Return the intervals of each facility outbreak outside its county's high-incidence spells.

    Each row is a run of consecutive days. Days with an unknown county rate count as outside any
    spell. Outbreaks missing a state or FIPS code are excluded.
    """
    outbreaks_df = checkpoint(_read_outbreaks(spark, data_dir, quiet_days))
    spells_df = _read_spells(spark, data_dir, high_rate)
    return subtract_spans(
        outbreaks_df, spells_df, _COUNTY_KEYS, _OUTBREAK_SPAN, _SPELL_SPAN, _PERIOD_SPAN
    ).select(
        "facility_id",
        *_OUTBREAK_SPAN,
        "peak_cases",
        *_COUNTY_KEYS,
        *_PERIOD_SPAN,
        overlap_days(_OUTBREAK_SPAN, _PERIOD_SPAN).alias("days"),
    )


def county_outbreak_periods(
    spark: SparkSession, data_dir: str, quiet_days: int = QUIET_DAYS
) -> DataFrame:
    """Return each county's continuous outbreak periods and their peak concurrent outbreak counts.

    ``peak_date`` is the first day at that peak. Counties are keyed by reported state and FIPS code.
    """
    periods_df = merge_spans(
        _read_outbreaks(spark, data_dir, quiet_days), _COUNTY_KEYS, _OUTBREAK_SPAN
    )
    column_mapping = {
        "spans": "outbreaks",
        "peak": "peak_outbreaks",
        **dict(zip(_OUTBREAK_SPAN, _PERIOD_SPAN)),
    }
    return periods_df.withColumnsRenamed(column_mapping)


def _read_outbreaks(spark: SparkSession, data_dir: str, quiet_days: int) -> DataFrame:
    outbreaks_df = outbreaks_with_county(
        read_table(spark, data_dir, "facility_reports"), quiet_days
    )
    return outbreaks_df.dropna(subset=_COUNTY_KEYS).withColumnsRenamed(
        dict(zip(_PERIOD_SPAN, _OUTBREAK_SPAN))
    )


def _read_spells(spark: SparkSession, data_dir: str, high_rate: float) -> DataFrame:
    spells_df = high_incidence_spells(spark, data_dir, high_rate)
    spells_with_fips = join_dimension(spells_df, read_counties(spark, data_dir), COUNTY)
    return spells_with_fips.withColumnsRenamed(dict(zip(_PERIOD_SPAN, _SPELL_SPAN)))
