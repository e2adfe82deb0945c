"""DuckDB reference SQL for county lookups by name."""

from epitally.plans.county_sql import COUNTY_DAILY_SQL
from epitally.plans.drilldown import DEFAULT_COUNTY
from epitally.plans.geography_sql import PAIRED_NAMES_SQL
from epitally.plans.zips_sql import ZIP_DAILY_SQL

COUNTY_RESPONSES_SQL = f"""
WITH chosen AS (
    SELECT county_name, state, arg_min(fips, position) AS fips
    FROM ({PAIRED_NAMES_SQL}) WHERE county_name NOT IN ('', 'NA') GROUP BY ALL
), panels AS (
    SELECT 'county' AS level, county AS place, * FROM ({COUNTY_DAILY_SQL})
    UNION ALL BY NAME
    SELECT 'zip' AS level, zip AS place, * FROM ({ZIP_DAILY_SQL})
)
SELECT county_name, state, level, place, date, county, fips, population, cases, new_cases,
    cases_per_100k, new_cases_avg, new_cases_100k, new_cases_100k_avg, deaths, new_deaths,
    new_deaths_avg, new_tests, new_tests_avg, pos, pos_avg, inpatient_percent_occupied,
    icu_percent_occupied
FROM panels JOIN chosen USING (state, fips)"""

SINGLE_COUNTY_RESPONSE_SQL = (
    f"FROM ({COUNTY_RESPONSES_SQL}) WHERE county_name = '{DEFAULT_COUNTY}'"
)
