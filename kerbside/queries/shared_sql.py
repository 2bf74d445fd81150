"""Shared DuckDB SQL fragments for parsing raw strings and running point-in-polygon tests against zones.

The geometry uses brute-force ray casting, testing every point against every edge at its latitude, so that it
provides an independent check of the grid index.
"""

from kerbside.queries.activity_sql import haversine_km_sql


def as_text(column: str) -> str:
    return f"nullif({column}, '')"


def as_double(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


def as_int(column: str) -> str:
    return f"CASE WHEN {column} NOT ILIKE '%e%' THEN TRY_CAST(trunc({as_double(column)}) AS INT) END"


def as_time(column: str) -> str:
    timestamp = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {column} THEN {timestamp} END"


# Parser for each field, in the column order of the typed tables.
TRIP_PARSERS = {
    **dict.fromkeys(["medallion", "hack_license"], as_text),
    "pickup_datetime": as_time,
    "rate_code": as_int,
    "store_and_fwd_flag": as_text,
    "dropoff_datetime": as_time,
    **dict.fromkeys(["passenger_count", "trip_time_in_secs"], as_int),
    **dict.fromkeys(
        ["trip_distance", "pickup_longitude", "pickup_latitude"], as_double
    ),
    **dict.fromkeys(["dropoff_longitude", "dropoff_latitude"], as_double),
}
FARE_PARSERS = {
    **dict.fromkeys(["medallion", "hack_license"], as_text),
    "pickup_datetime": as_time,
    **dict.fromkeys(["vendor_id", "payment_type"], as_text),
    **dict.fromkeys(
        ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"], as_double
    ),
    "total_amount": as_double,
}


def _parsed_columns_sql(parsers: dict) -> str:
    return ", ".join(f"{parser(name)} AS {name}" for name, parser in parsers.items())


def typed_trips_sql(carried: str = "") -> str:
    return f"""
SELECT *, trip_distance * 1.60934 AS trip_distance_km,
       CASE WHEN trip_time_in_secs <> 0 THEN trip_distance_km / trip_time_in_secs * 3600
            WHEN trip_time_in_secs = 0 THEN trip_distance_km * 'infinity'::DOUBLE END AS average_speed_kmh,
       {haversine_km_sql("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")}
           AS great_circle_distance_km
FROM (SELECT {carried} {_parsed_columns_sql(TRIP_PARSERS)} FROM trip_data)"""


TYPED_TRIPS = typed_trips_sql()


def typed_fares_sql(source: str = "trip_fare", carried: str = "") -> str:
    parsed_sql = f"SELECT {carried} {_parsed_columns_sql(FARE_PARSERS)} FROM {source}"
    return f"SELECT *, tip_amount + fare_amount AS taxi_revenue FROM ({parsed_sql})"


def polygons_sql(geometry: str) -> str:
    return f"""CASE ({geometry} ->> 'type')
        WHEN 'Polygon' THEN [TRY_CAST({geometry} -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST({geometry} -> 'coordinates' AS DOUBLE[][][][]) END"""


def zone_ctes(prefix: str, table: str, id_column: str) -> str:
    """Build the ``<prefix>_zones`` and ``<prefix>_edges`` common table expressions."""
    return f"""
    {prefix}_shapes AS MATERIALIZED (
        SELECT {id_column} AS zone_id, feature ->> 'id' AS feature_id, feature -> 'properties' AS properties,
               {polygons_sql("(feature -> 'geometry')")} AS polygons
        FROM {table}
    ), {prefix}_edges AS MATERIALIZED (
        SELECT zone_id, polygon_no, ring_no, e[1][1] AS x1, e[1][2] AS y1, e[2][1] AS x2, e[2][2] AS y2
        FROM (SELECT zone_id, polygon_no, ring_no, unnest(list_zip(ring[:-2], ring[2:])) AS e FROM (
            SELECT zone_id, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM (
                SELECT zone_id, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS polygon_no
                FROM {prefix}_shapes)))
        WHERE e[1] <> e[2]
    ), {prefix}_zones AS MATERIALIZED (
        SELECT * FROM {prefix}_shapes JOIN (
            SELECT zone_id, sum(IF(ring_no = 1, area, -area))::DOUBLE / 2 AS area,
                   min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
            FROM (
                SELECT zone_id, polygon_no, ring_no,
                       abs(sum(x1::DECIMAL(19, 12) * y2::DECIMAL(16, 12) - x2::DECIMAL(19, 12) * y1::DECIMAL(16, 12)))
                           AS area,
                       min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax
                FROM {prefix}_edges GROUP BY ALL
            ) GROUP BY 1
        ) USING (zone_id)
    )"""


BOROUGH_CTES = zone_ctes("borough", "boroughs", "feature_no")
DISTRICT_CTES = zone_ctes("district", "districts", "district_id")

RANKED_BOROUGHS = """
SELECT zone_id AS feature_no, feature_id, (properties ->> 'boroughCode')::INT AS code,
       properties ->> 'borough' AS borough, properties ->> 'name' AS name, area, xmin, ymin, xmax, ymax,
       (row_number() OVER (ORDER BY code, area DESC, zone_id))::INT AS priority
FROM borough_zones"""


def point_in_polygon_sql(
    points: str, zone_prefix: str, max_distance: float = 0.0, per_zone: bool = False
) -> str:
    """Build SQL that tests each distinct point against at least the zones within ``max_distance``.

    The output columns are ``x, y, zone_id, enclosed, gap, inside``.
    With ``per_zone``, each point is tested only against the zone in its own ``zone_id`` column.
    """
    projection = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / (pow(x2 - x1, 2) + pow(y2 - y1, 2))"
    clamped = f"least(greatest({projection}, 0), 1)"
    padding = max_distance + 1e-9
    return f"""
    SELECT x, y, e.zone_id,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x - x1 < (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1 AS enclosed,
           min(sqrt(pow(x - x1 - {clamped} * (x2 - x1), 2) + pow(y - y1 - {clamped} * (y2 - y1), 2))) AS gap,
           enclosed AND gap > 1e-12 AS inside
    FROM (SELECT DISTINCT x, y {", zone_id" if per_zone else ""} FROM {points}) p
    JOIN {zone_prefix}_edges e ON y >= least(y1, y2) - {padding} AND y <= greatest(y1, y2) + {padding}
         {"AND p.zone_id = e.zone_id" if per_zone else ""}
    GROUP BY x, y, e.zone_id"""


def trip_endpoints_sql(trips: str) -> str:
    return f"""(
    SELECT pickup_longitude AS x, pickup_latitude AS y, true AS starts FROM {trips}
    UNION ALL SELECT dropoff_longitude, dropoff_latitude, false FROM {trips})"""


def labelled_trips_sql(carried: str = "") -> str:
    return f"""
WITH {BOROUGH_CTES}, trips AS MATERIALIZED ({typed_trips_sql(carried)}),
named AS MATERIALIZED (
    SELECT x, y, arg_min(borough, priority) AS borough
    FROM ({point_in_polygon_sql(trip_endpoints_sql("trips"), "borough")}) JOIN ({RANKED_BOROUGHS}) ON feature_no = zone_id
    WHERE inside GROUP BY x, y
)
SELECT trips.*,
       CASE WHEN pickup_longitude + pickup_latitude IS NOT NULL THEN coalesce(p.borough, 'NA') END AS pickup_borough,
       CASE WHEN dropoff_longitude + dropoff_latitude IS NOT NULL THEN coalesce(d.borough, 'NA') END
           AS dropoff_borough
FROM trips
LEFT JOIN named p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN named d ON d.x = dropoff_longitude AND d.y = dropoff_latitude"""


LABELLED_TRIPS = labelled_trips_sql()
