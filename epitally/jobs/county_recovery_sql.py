"""DuckDB reference SQL for recovering the county of each hospital row."""

from epitally.plans.geography_sql import ZIP_CROSSWALK_SQL

RECOVERED_COUNTIES_SQL = f"""
WITH filed AS MATERIALIZED (
    SELECT row_number() OVER () AS line, hospital_pk, collection_week, state, zip, fips_code
    FROM hospital_weeks
), matches AS (
    SELECT line, fips, county, if(fips = fips_code, 'code', 'zeros') AS rule
    FROM filed JOIN county_codes USING (state) WHERE ltrim(fips, '0') = ltrim(fips_code, '0')
    UNION ALL
    SELECT line, fips, county, 'zip' FROM filed JOIN ({ZIP_CROSSWALK_SQL}) USING (state, zip)
)
SELECT * EXCLUDE (line, rule), coalesce(rule, 'none') AS matched_by
FROM filed LEFT JOIN matches USING (line)
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY list_position(['code', 'zeros', 'zip'], rule), fips, county
) = 1"""
