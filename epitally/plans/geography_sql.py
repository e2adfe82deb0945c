"""DuckDB SQL for county names and the ZIP crosswalk."""

from epitally.sources.cells_sql import NUMBER_SQL

LISTED_COUNTIES_SQL = (
    "SELECT state, county, min(fips) AS fips FROM county_codes GROUP BY ALL"
)

COUNTIES_WITH_FIPS_SQL = (
    "SELECT DISTINCT state, county, fips FROM county_codes WHERE fips IS NOT NULL"
)

PAIRED_NAMES_SQL = """
WITH labels AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY line_no) AS position,
        count(*) OVER (PARTITION BY state) AS length
    FROM county_labels
), codes AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY line_no) AS position,
        count(*) OVER (PARTITION BY state) AS length
    FROM county_codes WHERE fips IS NOT NULL
)
SELECT state, position, county_name, county, fips
FROM labels JOIN codes USING (state, position, length)"""

COUNTY_NAMES_SQL = f"SELECT * EXCLUDE (position) FROM ({PAIRED_NAMES_SQL})"

ZIP_CROSSWALK_SQL = f"""
SELECT state, zip, fips, county
FROM zip_overlap JOIN county_codes USING (fips)
WHERE zip IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, zip ORDER BY {NUMBER_SQL.format("tot_ratio")} DESC NULLS LAST, fips, county
) = 1"""
