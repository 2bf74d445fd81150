"""DuckDB SQL equivalents of the queries in ``quality``."""

from kerbside.queries.shared_sql import (
    FARE_PARSERS,
    LABELLED_TRIPS,
    TRIP_PARSERS,
    TYPED_TRIPS,
    as_text,
    as_time,
    typed_fares_sql,
)
from kerbside.schemas import FARE_FIELDS, RIDE_COLUMNS, TRIP_FIELDS

_FIELD = '("([^"]|"")*"|[^",]*)'

_CSV_TABLES = rf"""
trimmed AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_replace(IF(is_header, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', '') AS line
    FROM csv_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN [
        IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM trimmed
), headers AS (
    SELECT file_name, line AS header, coalesce([trim(f, ' ') FOR f IN fields], []) AS names FROM split WHERE is_header
), classified AS (
    SELECT *, CASE WHEN is_header THEN NULL WHEN line = '' THEN 'empty' WHEN line = header THEN 'copy'
                   WHEN fields IS NULL THEN 'quotes' WHEN len(fields) < len(names) THEN 'short'
                   WHEN len(fields) > len(names) THEN 'long' ELSE 'good' END AS class
    FROM split JOIN headers USING (file_name)
)"""


def scanned_lines_sql(prefix: str, fields) -> str:
    columns = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in fields
    )
    return f"""
    WITH {_CSV_TABLES} SELECT file_name, line_no, {columns} FROM classified
    WHERE class IN ('short', 'long', 'good') AND file_name GLOB '{prefix}_*.csv'"""


TRIP_CSV_SCAN = scanned_lines_sql("trip_data", TRIP_FIELDS)
FARE_CSV_SCAN = typed_fares_sql(
    f"({scanned_lines_sql('trip_fare', FARE_FIELDS)})", "file_name, line_no,"
)

CSV_DELIVERY_VALIDATION = f"""
WITH {_CSV_TABLES}
SELECT file_name, len(names)::INT AS header_fields, count(class) AS data_lines,
       count(*) FILTER (class = 'empty') AS empty_lines, count(*) FILTER (class = 'copy') AS header_copies,
       count(*) FILTER (class = 'quotes') AS badly_quoted, count(*) FILTER (class = 'short') AS short_lines,
       count(*) FILTER (class = 'long') AS long_lines, count(*) FILTER (class = 'good') AS good_lines
FROM classified GROUP BY 1, 2"""

TRIPS_TYPED = TYPED_TRIPS
FARES_TYPED = typed_fares_sql()

PAIRED_RIDES = f"""
SELECT {", ".join(RIDE_COLUMNS)}
FROM ({LABELLED_TRIPS}) JOIN ({FARES_TYPED}) USING (medallion, hack_license, pickup_datetime)"""

_RULES = {
    "not_negotiated": "rate_code <> 5",
    "speed_ceiling": "average_speed_kmh < 120",
    "in_boroughs": "pickup_borough <> 'NA' AND dropoff_borough <> 'NA'",
    "plausible_distance": "rate_code <> 1 OR (rate_code = 1 AND great_circle_distance_km < trip_distance_km + 0.5)",
    "has_passengers": "passenger_count > 0",
    "positive_fare": "fare_amount > 0",
    "under_a_day": "trip_time_in_secs < 86400",
    "speed_floor": "average_speed_kmh > 1",
}
FAILED_RULES = " || ".join(
    f"IF({predicate}, [], ['{rule}'])" for rule, predicate in _RULES.items()
)
_JUDGED = f"SELECT *, {FAILED_RULES} AS failed_rules FROM ({PAIRED_RIDES})"

CLEANED_RIDES = (
    f"SELECT * EXCLUDE (failed_rules) FROM ({_JUDGED}) WHERE len(failed_rules) = 0"
)

REJECTED_RIDES = f"""
SELECT medallion, hack_license, pickup_datetime, rate_code, passenger_count, trip_time_in_secs, trip_distance_km,
       pickup_borough, dropoff_borough, fare_amount, failed_rules
FROM ({_JUDGED}) WHERE len(failed_rules) > 0"""

CLEANING_RULE_AUDIT = f"""
WITH rules AS (SELECT {list(_RULES)} AS names, unnest(range(1, {len(_RULES) + 1}))::INT AS rule_no)
SELECT rule_no, names[rule_no] AS rule, count(*) FILTER (list_contains(failed_rules, names[rule_no])) AS failed,
       count(*) FILTER (failed_rules = [names[rule_no]]) AS failed_alone,
       count(*) FILTER (NOT list_has_any(failed_rules, names[:rule_no])) AS remaining
FROM rules LEFT JOIN (SELECT failed_rules FROM ({_JUDGED})) ON true GROUP BY 1, 2"""

FIELD_PARSE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, file_month, '{name}' AS field,
           count(*) FILTER (coalesce({name}, '') = '') AS missing,
           count(*) FILTER ({name} <> '' AND {parser(name)} IS NULL) AS unreadable, count({parser(name)}) AS readable
    FROM {table} GROUP BY file_month"""
    for table, parsers in (("trip_data", TRIP_PARSERS), ("trip_fare", FARE_PARSERS))
    for name, parser in parsers.items()
    if parser is not as_text
)

LATE_AND_REPEATED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, file_month, count(*) AS delivered, count(*) FILTER (pickup IS NULL) AS undated,
           count(*) FILTER (month(pickup) < file_month) AS late, count(*) FILTER (copy_no > 1) AS repeated
    FROM (
        SELECT file_month, {as_time("pickup_datetime")} AS pickup,
               row_number() OVER (PARTITION BY {", ".join(fields)} ORDER BY file_month) AS copy_no
        FROM {table}
    ) GROUP BY file_month"""
    for table, fields in (("trip_data", TRIP_FIELDS), ("trip_fare", FARE_FIELDS))
)

TRIP_FARE_RECONCILIATION = f"""
SELECT *, CASE WHEN medallion IS NULL OR hack_license IS NULL OR pickup_datetime IS NULL THEN 'incomplete_key'
               WHEN fares = 0 THEN 'no_fare' WHEN trips = 0 THEN 'no_trip'
               WHEN trips * fares > 1 THEN 'repeated' END AS status,
       IF(status = 'incomplete_key', 0, trips * fares) AS joined_rows
FROM (
    SELECT medallion, hack_license, pickup_datetime, count(trip) AS trips, count(fare) AS fares
    FROM (SELECT *, 1 AS trip FROM ({TRIPS_TYPED}) UNION ALL BY NAME SELECT *, 1 AS fare FROM ({FARES_TYPED}))
    GROUP BY ALL
) WHERE status IS NOT NULL"""

FARE_TOTAL_MISMATCHES = f"""
SELECT vendor_id, file_month, count(*) AS fares, count(*) FILTER (difference IS NULL) AS incomplete,
       count(*) FILTER (difference <> 0) AS mismatched, coalesce(sum(difference), 0)::BIGINT AS net_difference_cents
FROM (
    SELECT *, round(total_amount * 100) - round(fare_amount * 100) - round(surcharge * 100) - round(mta_tax * 100)
              - round(tip_amount * 100) - round(tolls_amount * 100) AS difference
    FROM ({typed_fares_sql(carried="file_month,")})
) GROUP BY 1, 2"""

WAITING_METER_SPLIT = """
SELECT medallion, hack_license, pickup_datetime, pickup_borough, trip_time_in_secs, trip_distance_km,
       average_speed_kmh, fare_amount
FROM rides WHERE trip_time_in_secs >= 1200 AND average_speed_kmh < 5"""
