"""CLI that exposes each job or report as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from epitally.jobs import (
    cleaning,
    compaction,
    county_pages,
    county_recovery,
    incremental,
    ingest,
    poll,
    publish,
    rebuild,
    refresh,
    releases,
    serve,
    sql_access,
    stored_series,
)
from epitally.models import capacity, curves, fits, forecast
from epitally.plans import (
    county,
    demographics,
    drilldown,
    facilities,
    geography,
    hospitals,
    maps,
    occupancy,
    outbreaks,
    patients,
    quality,
    revisions,
    statewide,
    trends,
    zips,
)
from epitally.session import build_session
from epitally.sources.hosts import Fetcher
from epitally.storage.files import overwrite_parquet, write_csv
from epitally.storage.folders import exists
from epitally.storage.published import FORMATS
from epitally.streaming import facility_streams, hospital_streams, page_streams
from epitally.streaming.runner import Pace

Command = Callable[..., DataFrame]

COMMANDS: tuple[Command, ...] = (
    refresh.daily_refresh,
    refresh.refresh_from_services,
    refresh.serve_tables,
    refresh.published_table,
    releases.release_changes,
    releases.restore_release,
    serve.serve_county_requests,
    serve.serve_one_county,
    serve.published_counties,
    sql_access.query_published,
    sql_access.published_map_labels,
    county_pages.export_county_pages,
    county_pages.county_page,
    stored_series.refresh_county_series,
    stored_series.county_outcome_ratios,
    stored_series.joined_series,
    rebuild.rebuild,
    poll.poll_services,
    poll.incomplete_feeds,
    compaction.compact_archive,
    publish.publish_county_daily,
    publish.publish_zip_daily,
    publish.publish_state_daily,
    publish.publish_age_snapshot,
    publish.publish_race_snapshot,
    publish.publish_county_names,
    publish.publish_zip_crosswalk,
    publish.publish_workbook_crosswalks,
    publish.publish_occupancy,
    publish.publish_latest_occupancy,
    publish.export_sorted_hospitals,
    ingest.load_hospital_csv,
    ingest.load_workbook_files,
    ingest.validate_hospital_rows,
    county_recovery.recover_hospital_counties,
    cleaning.clean_sources,
    ingest.audit_feed_pages,
    ingest.flatten_feed_pages,
    ingest.store_feed_cells,
    ingest.store_revision_history,
    ingest.read_share_workbooks,
    incremental.merge_hospital_updates,
    incremental.update_county_occupancy,
    incremental.update_county_cases,
    page_streams.stream_feed_cells,
    page_streams.stream_county_cases,
    page_streams.stream_daily_headline,
    page_streams.stream_fetch_recovery,
    hospital_streams.stream_county_occupancy,
    facility_streams.stream_facility_cases,
    facility_streams.stream_facility_weekly,
    facility_streams.stream_facility_outbreaks,
    county.county_cases,
    county.county_deaths,
    county.county_tests,
    county.county_positivity,
    zips.zip_rolling_rates,
    zips.zip_rate_breaks,
    zips.zip_cases_apportioned,
    geography.crosswalk_changes,
    statewide.state_hospitalizations,
    statewide.state_tests,
    statewide.state_cases,
    statewide.state_deaths,
    statewide.daily_headline,
    demographics.indicator_snapshot,
    demographics.demographic_rates,
    demographics.age_weekly_wide,
    drilldown.county_drilldown,
    drilldown.zip_drilldown,
    drilldown.selected_county_zip_change,
    trends.recent_change,
    trends.trend_class,
    trends.cumulative_snapshot,
    trends.top_zips_per_county,
    trends.county_weekly_summary,
    trends.high_incidence_spells,
    maps.map_metrics,
    maps.hotspot_clusters,
    maps.nearest_icu_capacity,
    maps.smoothed_county_rates,
    occupancy.county_occupancy_daily,
    occupancy.occupancy_rollup,
    occupancy.occupancy_quantiles,
    patients.county_hospitalizations,
    hospitals.facility_latest,
    hospitals.hospital_reporting_gaps,
    hospitals.distinct_reporting_hospitals,
    facilities.facility_cases,
    facilities.facility_county_daily,
    facilities.facility_death_share,
    facilities.report_delay_quantiles,
    outbreaks.outbreak_spell_overlaps,
    outbreaks.outbreaks_outside_spells,
    outbreaks.county_outbreak_periods,
    quality.feed_header_catalog,
    quality.feed_coverage,
    quality.feed_date_drift,
    quality.cumulative_anomalies,
    quality.state_total_reconciliation,
    quality.unmatched_keys,
    revisions.county_cases_as_of,
    fits.county_growth_rate,
    fits.case_death_lag,
    fits.monotone_case_repair,
    forecast.county_case_forecast,
    capacity.icu_strain_prediction,
    capacity.occupancy_imputation,
    curves.county_curve_clusters,
)

# Extra argparse settings that cannot be inferred from the command signature.
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "out_dir": {
        "help": "folder to write to; by default a new one in spark.checkpoint.dir"
    },
    "file_format": {"choices": FORMATS},
    "states": {"nargs": "+", "help": "only these states"},
    "lookups_only": {"action": "store_true"},
    "service_root": {"help": "what the addresses in feed_services are relative to"},
    "compacted_dir": {
        "help": "skip the pages that were compacted into the history tier here"
    },
    "archive_dir": {"help": "folder of the page archive; it is begun if there is none"},
    "series": {"nargs": "+", "choices": tuple(stored_series.SERIES)},
    "release": {"type": int, "help": "the number of an earlier release"},
    "county_names": {"nargs": "+", "help": "display names"},
    "release_date": {"help": "yyyy-mm-dd"},
}


def build_parser(commands: Sequence[Command] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="epitally", description="Run one job or report on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="a new folder to store the result in: as CSV if named *.csv"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Command] = COMMANDS
) -> None:
    """Run the selected command and show or save the resulting DataFrame."""
    parser = build_parser(commands)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    if "files_per_batch" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    if "connections" in options:
        limits = {
            name: options.pop(name) for name in ("requests_per_second", "connections")
        }
        options["fetcher"] = Fetcher(**limits)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)
    spark = build_session()
    if save_path is not None and exists(spark, save_path):
        parser.error(f"--save must name a new folder, but {save_path} exists")
    result = command(spark, **options)
    if save_path is None:
        result.show(truncate=40)
    elif save_path.endswith(".csv"):
        write_csv(result, save_path)
    else:
        overwrite_parquet(result, save_path)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "spark":
        return
    if parameter.name == "fetcher":
        defaults = parameter.default
        help_text = "for each host; default: %(default)s"
        parser.add_argument(
            "--requests-per-second",
            type=float,
            default=defaults.requests_per_second,
            help=help_text,
        )
        parser.add_argument(
            "--connections", type=int, default=defaults.connections, help=help_text
        )
        return
    if parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="limit the size of a batch"
        )
        parser.add_argument(
            "--poll-seconds", type=int, help="keep running, looking this often"
        )
        return
    settings = dict(_OPTIONS.get(parameter.name, {}))
    if parameter.default is parameter.empty:
        settings["required"] = True
    else:
        settings["default"] = parameter.default
        settings.setdefault("help", "default: %(default)s")
    if parameter.annotation in ("int", "float"):
        settings["type"] = int if parameter.annotation == "int" else float
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)
