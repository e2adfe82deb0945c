"""DuckDB SQL that summarizes each county's document."""

from epitally.plans.county_sql import COUNTY_DAILY_SQL
from epitally.plans.demographics_sql import DEMOGRAPHIC_RATES_SQL
from epitally.plans.facilities_sql import FACILITY_CASES_SQL
from epitally.plans.geography_sql import COUNTY_NAMES_SQL
from epitally.plans.trends_sql import ZIP_RECENT_CHANGE_SQL

COUNTY_PAGE_OUTLINES_SQL = f"""
WITH days AS (
    SELECT state, fips, list(cases ORDER BY date, county) AS cases, max(date) AS last_date,
        CAST(sum(new_deaths) AS BIGINT) AS new_deaths_sum
    FROM ({COUNTY_DAILY_SQL}) GROUP BY state, fips
), zips AS (
    SELECT state, fips, list(zip ORDER BY zip) AS codes,
        CAST(sum(recent_cases) AS BIGINT) AS zip_recent_cases
    FROM ({ZIP_RECENT_CHANGE_SQL}) GROUP BY state, fips
), facilities AS (
    SELECT state, fips, list(facility_id ORDER BY facility_id) AS ids
    FROM ({FACILITY_CASES_SQL}) GROUP BY state, fips
), demographics AS (
    SELECT state, list(group_name ORDER BY breakdown, group_name) AS names
    FROM ({DEMOGRAPHIC_RATES_SQL}) GROUP BY state
)
SELECT state, county, fips, county_name, coalesce(cases, []) AS daily_cases,
    coalesce(codes, []) AS zip_codes, coalesce(ids, []) AS facility_ids,
    coalesce(names, []) AS group_names, last_date, new_deaths_sum, zip_recent_cases
FROM ({COUNTY_NAMES_SQL})
LEFT JOIN days USING (state, fips)
LEFT JOIN zips USING (state, fips)
LEFT JOIN facilities USING (state, fips)
LEFT JOIN demographics USING (state)"""
