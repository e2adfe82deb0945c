"""DuckDB reference SQL for the refresh, the rebuild and the served tables."""

from epitally.plans.county_sql import COUNTY_DAILY_SQL
from epitally.plans.demographics_sql import AGE_SNAPSHOT_SQL, RACE_SNAPSHOT_SQL
from epitally.plans.geography_sql import COUNTY_NAMES_SQL, ZIP_CROSSWALK_SQL
from epitally.plans.occupancy_sql import LATEST_OCCUPANCY_SQL, WEEKLY_OCCUPANCY_SQL
from epitally.plans.statewide_sql import STATE_DAILY_SQL
from epitally.plans.zips_sql import ZIP_DAILY_SQL
from epitally.sources.tables import parse_column_types
from epitally.storage.published import TABLES

_SERVED = {
    "county_daily": COUNTY_DAILY_SQL,
    "zip_daily": ZIP_DAILY_SQL,
    "state_daily": STATE_DAILY_SQL,
    "age_snapshot": AGE_SNAPSHOT_SQL,
    "race_snapshot": RACE_SNAPSHOT_SQL,
}
REFRESHED_TABLES_SQL = {**_SERVED, "county_names": COUNTY_NAMES_SQL}
_LOOKUPS = {
    "zip_crosswalk": ZIP_CROSSWALK_SQL,
    "county_occupancy_weekly": WEEKLY_OCCUPANCY_SQL,
    "county_occupancy_latest": LATEST_OCCUPANCY_SQL,
}

_REFRESHED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({sql})"
    for name, sql in REFRESHED_TABLES_SQL.items()
)

REFRESH_SUMMARY_SQL = f"""
SELECT table_name, state, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    CAST(sum(coalesce(cases, confirmed_cases)) AS BIGINT) AS cases_sum
FROM ({_REFRESHED_ROWS}) GROUP BY table_name, state"""

RESTARTED_REBUILD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {attempt} AS attempt, count(*) AS row_count,
        count(DISTINCT state) AS state_count FROM ({sql})"""
    for attempt, tables in enumerate((_LOOKUPS, REFRESHED_TABLES_SQL), start=1)
    for name, sql in tables.items()
)


def _column_profile_sql(column: str, dtype: str) -> str:
    is_text = dtype in ("string", "date")
    value_expr = f"nullif(nullif(CAST({column} AS VARCHAR), ''), 'NA')"
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", value_expr)
        if is_text
        else (f"{column}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""struct_pack(column_name := '{column}', row_count := count(*),
        null_count := count(*) - count({value_expr}), total := sum({numeric_expr}),
        min_text := min({text_expr}), max_text := max({text_expr}))"""


def _table_profile_sql(name: str) -> str:
    return ", ".join(
        _column_profile_sql(*field)
        for field in parse_column_types(TABLES[name].schema).items()
    )


SERVED_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, unnest([{_table_profile_sql(name)}], recursive := true) FROM ({sql})"
    for name, sql in _SERVED.items()
)
