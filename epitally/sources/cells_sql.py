"""Independent DuckDB SQL reference implementation of pages, records and cells, used in tests."""

# Template: call ``format`` with a text expression.
NUMBER_SQL = r"""
CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN TRY_CAST(trim({0}) AS DOUBLE) END"""

# Template: call ``format`` with a date expression.
WEEK_START_SQL = "({0} - CAST((isodow({0}) + 2) % 7 AS INTEGER))"

# Template: call ``format`` with a timestamp expression.
UTC_DAY_SQL = "CAST(make_timestamp(epoch_us({0})) AS DATE)"

PAGE_STATUS_SQL = """
SELECT *, CASE WHEN status = 'good' THEN CAST(body AS JSON) END AS document
FROM (
    SELECT page_id, state, feed, fetched_at, page_offset, body, count(*) AS deliveries,
        CASE WHEN body IS NULL OR regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'empty'
             WHEN NOT json_valid(body) THEN 'malformed'
             WHEN json_type(body, '$.features') = 'ARRAY' THEN 'good'
             WHEN json_type(body, '$.error') <> 'NULL' THEN 'service_error'
             ELSE 'no_features' END AS status
    FROM feed_pages
    GROUP BY ALL
)"""

# One row per attribute of each record, plus a null-header placeholder row for the record itself.
ATTRIBUTES_SQL = f"""
WITH elements AS (
    SELECT page_id, state, feed, fetched_at,
        page_offset + generate_subscripts(features, 1) - 1 AS position,
        json_extract(unnest(features), '$.attributes') AS attributes
    FROM (SELECT *, json_extract(document, '$.features[*]') AS features FROM ({PAGE_STATUS_SQL}))
), listed AS (
    SELECT * EXCLUDE (attributes),
        unnest(range(len(json_keys(attributes)) + 1)) AS ordinal,
        unnest(json_keys(attributes)) AS header,
        unnest(json_extract_string(attributes, '$.*')) AS text
    FROM elements
    WHERE json_type(attributes) = 'OBJECT'
), cleaned AS (
    SELECT *, regexp_replace(
        trim(regexp_replace(replace(lower(header), '''', ''), '[^a-z0-9]+', '_', 'g'), '_'),
        '^([0-9])', 'x\\1') AS stem
    FROM listed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, page_id, position, stem ORDER BY ordinal) AS nth
    FROM cleaned
)
SELECT * EXCLUDE (stem, nth), CASE nth WHEN 1 THEN stem ELSE stem || '_' || nth END AS clean_name
FROM numbered"""

# Assign each attribute a slot: -1 for the lead, zero-based after it, null for dropped attributes.
FIELDS_SQL = f"""
WITH slotted AS (
    SELECT *, CASE WHEN clean_name <> 'objectid' THEN
        count(*) FILTER (clean_name <> 'objectid')
            OVER (PARTITION BY feed, page_id, position ORDER BY ordinal) - 2 END AS slot
    FROM ({ATTRIBUTES_SQL})
), led AS (
    SELECT *, max(text) FILTER (slot = -1) OVER (PARTITION BY feed, page_id, position) AS lead_text
    FROM slotted
)
SELECT *, {NUMBER_SQL.format("text")} AS value FROM led"""

DATED_FIELDS_SQL = rf"""
WITH described AS (
    SELECT *,
        CASE feed WHEN 'cases_by_zip' THEN lead_text
                  WHEN 'tests_by_county'
                  THEN replace(regexp_replace(lower(lead_text), '[.'']', '', 'g'), ' ', '_')
                  ELSE CAST(position AS VARCHAR) END AS record_key,
        regexp_extract(clean_name, '\D(\d\d?)_(\d\d?)_(\d\d|\d\d\d\d)$', ['m', 'd', 'y'])
            AS spelled,
        CAST(CASE feed
            WHEN 'cases_by_county' THEN '2020-03-15'
            WHEN 'confirmed_deaths_by_county' THEN '2020-04-03'
            WHEN 'probable_deaths_by_county' THEN '2020-04-13'
            WHEN 'positivity_by_county' THEN '2020-03-30'
            WHEN 'cases_by_zip' THEN '2020-04-11'
            WHEN 'cases_by_age' THEN '2020-03-29'
            WHEN 'confirmed_deaths_by_age' THEN '2020-04-08'
            WHEN 'probable_deaths_by_age' THEN '2020-04-13'
            WHEN 'cases_by_race' THEN '2020-04-06'
            WHEN 'confirmed_deaths_by_race' THEN '2020-04-06'
            WHEN 'probable_deaths_by_race' THEN '2020-04-13'
            WHEN 'hospital_census' THEN '2020-03-26'
            WHEN 'tests_statewide' THEN '2020-03-24'
            WHEN 'cases_statewide' THEN '2020-03-04'
            WHEN 'confirmed_deaths_statewide' THEN '2020-03-18'
            WHEN 'probable_deaths_statewide' THEN '2020-03-29' END AS DATE) AS first_day
    FROM ({FIELDS_SQL})
)
SELECT * EXCLUDE (spelled, first_day), TRY_CAST(trunc(value) AS BIGINT) AS amount,
    if(feed IN ('cases_by_zip', 'tests_by_county'), record_key, clean_name) AS name,
    CASE feed WHEN 'cases_by_zip' THEN first_day + CAST(slot AS INTEGER)
              WHEN 'tests_by_county' THEN TRY_CAST(
                  concat_ws('-', right('20' || spelled.y, 4), spelled.m, spelled.d) AS DATE)
              ELSE first_day + CAST(position AS INTEGER) END AS date
FROM described
WHERE record_key IS NOT NULL AND (first_day IS NOT NULL OR feed = 'tests_by_county')"""

CURRENT_FIELDS_SQL = f"""
SELECT * FROM ({DATED_FIELDS_SQL})
QUALIFY rank() OVER (
    PARTITION BY state, feed, record_key ORDER BY fetched_at DESC, page_id DESC, position DESC
) = 1"""

COUNTED_CELLS_SQL = f"""
SELECT state, feed, name, date, value, amount
FROM ({CURRENT_FIELDS_SQL})
WHERE slot >= 0 AND date IS NOT NULL
QUALIFY slot = max(slot) OVER (PARTITION BY state, feed, name, date)"""

CELLS_SQL = f"SELECT * EXCLUDE (amount) FROM ({COUNTED_CELLS_SQL})"

NUMERIC_RECORDS_SQL = f"""
SELECT page_id, state, feed, fetched_at, position,
    max(clean_name) FILTER (slot = -1) AS lead_name, lead_text,
    coalesce(list(clean_name ORDER BY slot) FILTER (slot >= 0), []) AS names,
    coalesce(list(value ORDER BY slot) FILTER (slot >= 0), []) AS numbers
FROM ({FIELDS_SQL})
GROUP BY page_id, state, feed, fetched_at, position, lead_text"""
