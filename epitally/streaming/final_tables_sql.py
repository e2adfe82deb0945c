"""DuckDB reference queries for the expected streaming output once all input has arrived."""

from epitally.plans.facilities_sql import LATEST_REPORTS_SQL
from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL
from epitally.plans.occupancy_sql import OCCUPANCY_AGGREGATES_SQL, VALID_REPORTS_SQL
from epitally.sources.cells_sql import (
    CELLS_SQL,
    WEEK_START_SQL,
    PAGE_STATUS_SQL,
    UTC_DAY_SQL,
)

SERIES_SUMMARY_SQL = f"""
SELECT state, feed, name, count(*) AS cell_count, count(*) - count(value) AS null_cells,
    max(date) AS last_date, arg_max_null(value, date) AS last_value, sum(value) AS value_sum
FROM ({CELLS_SQL}) GROUP BY state, feed, name"""

FAILURES_WITH_RETRIES_SQL = f"""
WITH pages AS (SELECT * EXCLUDE (body, document) FROM ({PAGE_STATUS_SQL}))
SELECT f.page_id, f.state, f.feed, f.page_offset, f.fetched_at AS failed_at,
    r.page_id AS retry_page_id, r.fetched_at AS retried_at
FROM pages AS f
LEFT JOIN pages AS r
    ON r.status = 'good' AND r.state = f.state AND r.feed = f.feed AND r.page_offset = f.page_offset
   AND epoch_us(r.fetched_at) - epoch_us(f.fetched_at) BETWEEN 1 AND 3600000000
WHERE f.status <> 'good'
QUALIFY row_number() OVER (PARTITION BY f.page_id ORDER BY r.fetched_at, r.page_id) = 1"""

REPORTED_OCCUPANCY_SQL = f"""
SELECT state, county, fips, collection_week, count(*) AS reports, {OCCUPANCY_AGGREGATES_SQL}
FROM ({VALID_REPORTS_SQL}) AS r JOIN ({COUNTIES_WITH_FIPS_SQL}) USING (state, fips)
GROUP BY state, county, fips, collection_week"""

LATEST_FACILITY_METRICS_SQL = f"""
SELECT facility_id, report_id, facility, state, fips, report_date, cases, deaths,
    first_report_date, peak_cases
FROM ({LATEST_REPORTS_SQL})
JOIN (
    SELECT facility_id, min(report_date) AS first_report_date, max(cases) AS peak_cases
    FROM facility_reports WHERE report_date IS NOT NULL GROUP BY facility_id
) USING (facility_id)"""

FACILITY_WEEKS_SQL = f"""
SELECT state, {WEEK_START_SQL.format("report_date")} AS week, count(DISTINCT report_id) AS reports,
    count(DISTINCT facility_id) AS facilities,
    count(DISTINCT report_id) FILTER ({UTC_DAY_SQL.format("received_at")} - report_date > 7)
        AS late_reports
FROM facility_reports WHERE state IS NOT NULL AND report_date IS NOT NULL GROUP BY 1, 2"""
