"""The drill-down views for the default county in DuckDB SQL."""

from epitally.plans.county_sql import COUNTY_DAILY_SQL
from epitally.plans.geography_sql import PAIRED_NAMES_SQL
from epitally.plans.trends_sql import ZIP_RECENT_CHANGE_SQL
from epitally.plans.zips_sql import ZIP_DAILY_SQL

CHOSEN_COUNTIES_SQL = f"""
SELECT state, arg_min(fips, position) AS fips
FROM ({PAIRED_NAMES_SQL}) WHERE county_name = 'Quillmere' GROUP BY state"""

COUNTY_DRILLDOWN_SQL = f"""
SELECT * FROM ({COUNTY_DAILY_SQL}) JOIN ({CHOSEN_COUNTIES_SQL}) USING (state, fips)"""

ZIP_DRILLDOWN_SQL = f"""
SELECT * FROM ({ZIP_DAILY_SQL}) JOIN ({CHOSEN_COUNTIES_SQL}) USING (state, fips)"""

COUNTY_ZIP_CHANGE_SQL = f"""
SELECT * EXCLUDE (county, population),
    recent_cases / nullif(sum(recent_cases) OVER (PARTITION BY state), 0) AS county_share
FROM ({ZIP_RECENT_CHANGE_SQL}) JOIN ({CHOSEN_COUNTIES_SQL}) USING (state, fips)"""
