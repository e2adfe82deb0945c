"""Feed data quality checks in DuckDB SQL."""

from epitally.plans.geography_sql import ZIP_CROSSWALK_SQL
from epitally.sources.cells_sql import (
    ATTRIBUTES_SQL,
    COUNTED_CELLS_SQL,
    CURRENT_FIELDS_SQL,
    PAGE_STATUS_SQL,
    UTC_DAY_SQL,
)
from epitally.sources.feeds import ALL_FEEDS

PAGE_AUDIT_SQL = f"""
SELECT page_id, state, feed, page_offset, deliveries, status,
    CAST(json_array_length(document, '$.features') AS INTEGER) AS record_count,
    CASE WHEN status <> 'good' THEN coalesce(fetched_at < max(fetched_at) FILTER (status = 'good')
        OVER (PARTITION BY state, feed, page_offset), false) END AS recovered
FROM ({PAGE_STATUS_SQL})"""

HEADER_CATALOG_SQL = f"""
SELECT *, {UTC_DAY_SQL.format("first_seen")}
    > min({UTC_DAY_SQL.format("first_seen")}) OVER (PARTITION BY state, feed) AS added_later
FROM (
    SELECT state, feed, header, clean_name, count(DISTINCT page_id) AS page_count,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM ({ATTRIBUTES_SQL}) WHERE header IS NOT NULL GROUP BY ALL
)"""

FEED_COVERAGE_SQL = f"""
WITH expected AS (
    SELECT state, unnest({[feed.name for feed in ALL_FEEDS]}) AS feed
    FROM (SELECT DISTINCT state FROM county_codes)
)
SELECT state, feed, count(DISTINCT name) AS name_count, count(date) AS cell_count,
    count(date) - count(value) AS null_cells, min(date) AS first_date, max(date) AS last_date,
    CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS INTEGER) AS missing_days,
    CAST(max(max(date)) OVER (PARTITION BY state) - max(date) AS INTEGER) AS days_behind
FROM expected LEFT JOIN ({COUNTED_CELLS_SQL}) USING (state, feed)
GROUP BY state, feed"""

OWN_DATES_SQL = rf"""
SELECT state, feed, date,
    CASE WHEN regexp_full_match(lead_text, '\d+')
         THEN CAST(epoch_ms(TRY_CAST(lead_text AS BIGINT)) AS DATE)
         WHEN regexp_full_match(lead_text, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST(lead_text AS DATE)
         WHEN regexp_full_match(lead_text, '\d\d?/\d\d?/(\d\d|\d\d\d\d)')
         THEN CAST(try_strptime(regexp_replace(lead_text, '/(\d\d)$', '/20\1'), '%m/%d/%Y') AS DATE)
    END AS own_date
FROM ({CURRENT_FIELDS_SQL})
WHERE header IS NULL AND feed NOT IN ('cases_by_zip', 'tests_by_county')"""

DATE_DRIFT_SQL = f"""
SELECT *, CAST(own_date - date AS INTEGER) AS drift_days
FROM ({OWN_DATES_SQL}) WHERE own_date IS DISTINCT FROM date"""

CUMULATIVE_ANOMALIES_SQL = f"""
SELECT state, feed, name, date, if(amount IS NULL, 'hole', 'drop') AS kind, amount AS cell_count,
    last_value(amount IGNORE NULLS) OVER earlier AS previous_count,
    max(date) FILTER (amount IS NOT NULL) OVER earlier AS previous_date
FROM ({COUNTED_CELLS_SQL})
WHERE regexp_matches(feed, '^(cases|confirmed_deaths|probable_deaths)_')
WINDOW earlier AS (
    PARTITION BY state, feed, name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY previous_count IS NOT NULL AND coalesce(amount < previous_count, true)"""

TOTAL_RECONCILIATION_SQL = f"""
SELECT state, regexp_extract(feed, '^(cases|confirmed_deaths|probable_deaths)_', 1) AS measure,
    date, max(amount) FILTER (suffix(feed, '_statewide') AND name = 'count') AS state_total,
    CAST(sum(amount) FILTER (suffix(feed, '_by_county')) AS BIGINT) AS county_sum,
    CAST(sum(amount) FILTER (suffix(feed, '_by_age')) AS BIGINT) AS age_sum,
    CAST(sum(amount) FILTER (suffix(feed, '_by_race')) AS BIGINT) AS race_sum,
    state_total - county_sum AS county_gap, state_total - age_sum AS age_gap,
    state_total - race_sum AS race_gap
FROM ({COUNTED_CELLS_SQL})
WHERE measure <> ''
GROUP BY 1, 2, 3 HAVING bool_or(suffix(feed, '_statewide') AND name = 'count')"""

UNMATCHED_KEYS_SQL = f"""
WITH cells AS (SELECT state, feed, name AS county, name AS zip FROM ({COUNTED_CELLS_SQL})),
unmatched AS (
    SELECT 'feed_county' AS check_name, state, county AS key_text
    FROM cells ANTI JOIN county_codes USING (state, county)
    WHERE suffix(feed, '_by_county') AND feed <> 'positivity_by_county'
    UNION ALL
    SELECT 'county_population', state, county
    FROM county_codes ANTI JOIN county_population USING (county, fips) WHERE fips IS NOT NULL
    UNION ALL
    SELECT 'zip_population', state, zip
    FROM cells ANTI JOIN zip_population USING (zip) WHERE feed = 'cases_by_zip'
    UNION ALL
    SELECT 'zip_county', state, zip
    FROM cells ANTI JOIN ({ZIP_CROSSWALK_SQL}) USING (state, zip) WHERE feed = 'cases_by_zip'
    UNION ALL
    SELECT 'hospital_fips', state, fips
    FROM (SELECT state, fips_code AS fips FROM hospital_weeks)
    ANTI JOIN county_codes USING (state, fips)
    UNION ALL
    SELECT 'facility_fips', state, fips
    FROM facility_reports ANTI JOIN county_codes USING (state, fips)
)
SELECT *, count(*) AS affected FROM unmatched
WHERE state IS NOT NULL AND key_text IS NOT NULL GROUP BY ALL"""
