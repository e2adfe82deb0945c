"""DuckDB SQL equivalent of the outcome ratios built from the stored county series."""

from epitally.plans.county_sql import (
    COUNTY_CASES_SQL,
    COUNTY_DEATHS_SQL,
    COUNTY_TESTS_SQL,
)

OUTCOME_RATIOS_SQL = f"""
SELECT state, date, county, c.fips, cases, deaths, deaths / nullif(cases, 0) AS deaths_per_case,
    new_tests_avg / nullif(new_cases_avg, 0) AS tests_per_case
FROM ({COUNTY_CASES_SQL}) AS c
JOIN ({COUNTY_DEATHS_SQL}) USING (state, county, date)
JOIN ({COUNTY_TESTS_SQL}) USING (state, county, date)"""
