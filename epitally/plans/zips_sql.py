"""DuckDB SQL for the ZIP tables."""

from epitally.plans.county_sql import INCREASE_SQL, WEEK_MEAN_SQL
from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL, ZIP_CROSSWALK_SQL
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, NUMBER_SQL

ZIP_COUNTS_SQL = f"""
SELECT state, name AS zip, date, coalesce(amount, 0) AS cases
FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'cases_by_zip'"""

ZIP_DAILY_SQL = f"""
SELECT state, date, zip, cases, {INCREASE_SQL.format("cases")} AS new_cases, population,
    cases / nullif(population, 0) * 100000 AS cases_per_100k, fips, county
FROM ({ZIP_COUNTS_SQL})
JOIN zip_population USING (zip)
LEFT JOIN ({ZIP_CROSSWALK_SQL}) USING (state, zip)
WINDOW series AS (PARTITION BY state, zip ORDER BY date)"""

ZIP_ROLLING_RATES_SQL = f"""
SELECT state, zip, date, county, new_cases, {WEEK_MEAN_SQL.format("new_cases")} AS new_cases_avg,
    new_cases / nullif(population, 0) * 100000 AS new_cases_100k,
    new_cases_avg / nullif(population, 0) * 100000 AS new_cases_100k_avg
FROM ({ZIP_DAILY_SQL})
WINDOW series AS (PARTITION BY state, zip ORDER BY date)"""

APPORTIONED_CASES_SQL = f"""
WITH shares AS (
    SELECT zip, fips, coalesce(max({NUMBER_SQL.format("tot_ratio")}), 0) AS share
    FROM zip_overlap GROUP BY zip, fips
), estimates AS (
    SELECT state, county, fips, date, count(*) AS zip_count,
        sum(cases * share) AS apportioned_cases,
        CAST(sum(if(is_assigned, cases, 0)) AS BIGINT) AS assigned_cases
    FROM ({ZIP_COUNTS_SQL})
    JOIN shares USING (zip)
    JOIN ({COUNTIES_WITH_FIPS_SQL}) USING (state, fips)
    LEFT JOIN (SELECT *, true AS is_assigned FROM ({ZIP_CROSSWALK_SQL}))
        USING (state, zip, fips, county)
    GROUP BY state, county, fips, date
), reported AS (
    SELECT state, name AS county, date, amount AS reported_cases
    FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'cases_by_county'
)
SELECT * FROM estimates LEFT JOIN reported USING (state, county, date)"""
