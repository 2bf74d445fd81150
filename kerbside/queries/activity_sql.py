"""DuckDB SQL reference implementations of the ``activity`` queries."""

RIDE_ORDER = "pickup_datetime, dropoff_datetime NULLS LAST, medallion, dropoff_borough"


def haversine_km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    haversine = f"""(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"""
    return f"2 * 6378.137 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE abs({haversine}) END))"


DRIVER_RIDE_SEQUENCE = f"""
SELECT hack_license, row_number() OVER drive AS seq, medallion, pickup_datetime, dropoff_datetime, dropoff_borough,
       date_diff('second', dropoff_datetime, lead(pickup_datetime) OVER drive) AS wait_seconds,
       coalesce(wait_seconds BETWEEN 1 AND 14399, false) AS plausible
FROM rides WINDOW drive AS (PARTITION BY hack_license ORDER BY {RIDE_ORDER})"""

WAIT_BY_BOROUGH = f"""
SELECT dropoff_borough, avg(wait_seconds) AS average_wait, stddev_samp(wait_seconds) AS stdDev_wait
FROM ({DRIVER_RIDE_SEQUENCE}) WHERE plausible GROUP BY 1"""

EMPTY_RUNNING = f"""
WITH moves AS (
    SELECT *, lead(r) OVER (
        PARTITION BY hack_license
        ORDER BY {RIDE_ORDER}, pickup_borough, pickup_longitude, pickup_latitude, dropoff_longitude,
                 dropoff_latitude
    ) AS n
    FROM rides r
)
SELECT dropoff_borough AS from_borough, n.pickup_borough AS to_borough, count(*) AS moves,
       avg(date_diff('second', dropoff_datetime, n.pickup_datetime)) AS avg_wait_seconds,
       sum({haversine_km_sql("dropoff_longitude", "dropoff_latitude", "n.pickup_longitude", "n.pickup_latitude")})
           AS sum_empty_km,
       count(*) / sum(count(*)) OVER (PARTITION BY dropoff_borough) AS share
FROM moves WHERE date_diff('second', dropoff_datetime, n.pickup_datetime) BETWEEN 1 AND 14399 GROUP BY 1, 2"""

VEHICLE_JUMPS = f"""
SELECT medallion, pickup_datetime, dropoff_datetime,
       date_diff('second', dropoff_datetime, n.pickup_datetime) AS gap_seconds,
       {haversine_km_sql("dropoff_longitude", "dropoff_latitude", "n.pickup_longitude", "n.pickup_latitude")} AS jump_km
FROM (
    SELECT *, lead(r) OVER (
        PARTITION BY medallion
        ORDER BY pickup_datetime, dropoff_datetime NULLS LAST, pickup_longitude, pickup_latitude, dropoff_longitude,
                 dropoff_latitude
    ) AS n
    FROM rides r
)
WHERE gap_seconds >= 0 AND jump_km > 0.5 + gap_seconds / 30"""

DRIVER_SHIFTS = """
WITH ended AS (
    SELECT *, greatest(pickup_datetime, coalesce(dropoff_datetime, pickup_datetime)) AS ride_end FROM rides
), gaps AS (
    SELECT *, date_diff('second', max(ride_end) OVER (
        PARTITION BY hack_license ORDER BY pickup_datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ), pickup_datetime) AS gap
    FROM ended
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 14400) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_no
    FROM gaps
)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(ride_end) AS shift_end, count(*) AS rides,
       sum(trip_time_in_secs)::BIGINT AS occupied_seconds, sum(taxi_revenue) AS revenue,
       count(DISTINCT medallion) AS vehicles
FROM numbered GROUP BY hack_license, shift_no"""

OVERLAPPING_VEHICLE_RIDES = """
WITH spans AS (
    SELECT DISTINCT medallion, hack_license AS license, pickup_datetime AS pickup, dropoff_datetime AS dropoff
    FROM rides WHERE dropoff_datetime > pickup_datetime
)
SELECT a.medallion, a.license AS first_license, a.pickup AS first_pickup, a.dropoff AS first_dropoff,
       b.license AS second_license, b.pickup AS second_pickup, b.dropoff AS second_dropoff,
       date_diff('second', b.pickup, least(a.dropoff, b.dropoff)) AS overlap_seconds
FROM spans a JOIN spans b ON a.medallion = b.medallion AND a.pickup < b.dropoff AND b.pickup < a.dropoff
WHERE (a.pickup, a.dropoff, a.license) < (b.pickup, b.dropoff, b.license)"""

PEAK_CONCURRENT_RIDES = """
WITH instants AS (SELECT DISTINCT pickup_borough, pickup_datetime AS instant FROM rides),
events AS (
    SELECT pickup_borough, pickup_datetime AS instant, 1 AS change FROM rides WHERE trip_time_in_secs > 0
    UNION ALL
    SELECT pickup_borough, pickup_datetime + to_seconds(trip_time_in_secs), -1 FROM rides WHERE trip_time_in_secs > 0
    UNION ALL
    SELECT *, 0 FROM instants
), under_way AS (
    SELECT *, sum(change) OVER (PARTITION BY pickup_borough ORDER BY instant) AS n FROM events
)
SELECT pickup_borough, instant::DATE AS pickup_date, n::BIGINT AS peak_rides, instant AS peak_time
FROM under_way WHERE change = 0
QUALIFY row_number() OVER (PARTITION BY pickup_borough, pickup_date ORDER BY n DESC, instant) = 1"""


def _connected_components_cte(edges_table: str) -> str:
    """Build the recursive CTE ``lowest(node, label)``. Edges ``a, b`` must be symmetric and include self-loops."""
    return f"""
    lowest(node, label) USING KEY (node) AS (
        SELECT DISTINCT a, a FROM {edges_table}
        UNION
        SELECT l.b, min(changed.label)
        FROM lowest changed JOIN {edges_table} l ON l.a = changed.node JOIN recurring.lowest known ON known.node = l.b
        WHERE changed.label < known.label GROUP BY l.b
    )"""


FLEET_COMPONENTS = f"""
WITH RECURSIVE driven AS (SELECT DISTINCT hack_license, medallion FROM rides),
links AS (SELECT DISTINCT x.medallion AS a, y.medallion AS b FROM driven x JOIN driven y USING (hack_license)),
{_connected_components_cte("links")},
fleets AS (
    SELECT label AS fleet, count(DISTINCT medallion) AS fleet_vehicles,
           count(DISTINCT hack_license) AS fleet_drivers, count(*) AS fleet_rides
    FROM rides JOIN lowest ON node = medallion GROUP BY 1
)
SELECT node AS medallion, fleets.* FROM lowest JOIN fleets ON fleet = label"""

PICKUP_HEATMAP = """
SELECT floor(x * 1000)::BIGINT AS cell_x, floor(y * 1000)::BIGINT AS cell_y, count(*) FILTER (starts) AS pickups,
       count(*) FILTER (NOT starts) AS dropoffs, sum(taxi_revenue) AS pickup_revenue
FROM (
    SELECT pickup_longitude AS x, pickup_latitude AS y, true AS starts, taxi_revenue FROM rides
    UNION ALL SELECT dropoff_longitude, dropoff_latitude, false, NULL FROM rides
) GROUP BY 1, 2"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE dense AS (
    SELECT floor(pickup_longitude * 500)::BIGINT AS cell_x, floor(pickup_latitude * 500)::BIGINT AS cell_y,
           count(*) AS pickups, row_number() OVER (ORDER BY cell_x, cell_y) AS node
    FROM rides GROUP BY 1, 2 HAVING pickups >= 2 AND pickups * 2000 >= (SELECT count(*) FROM rides)
), links AS (
    SELECT p.node AS a, q.node AS b
    FROM dense p JOIN dense q ON abs(p.cell_x - q.cell_x) <= 1 AND abs(p.cell_y - q.cell_y) <= 1
), {_connected_components_cte("links")}
SELECT cell_x, cell_y, pickups, arg_min(cell_x, node) OVER spot AS hotspot_x,
       arg_min(cell_y, node) OVER spot AS hotspot_y, count(*) OVER spot AS hotspot_cells,
       (sum(pickups) OVER spot)::BIGINT AS hotspot_pickups
FROM dense JOIN lowest USING (node) WINDOW spot AS (PARTITION BY label)"""

FLOW_CENTRALITY = """
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT [floor(pickup_longitude * 100), floor(pickup_latitude * 100)]::BIGINT[] AS source,
           [floor(dropoff_longitude * 100), floor(dropoff_latitude * 100)]::BIGINT[] AS target,
           count(*) AS n, 0.85 * count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM rides GROUP BY 1, 2
), cells AS MATERIALIZED (
    SELECT cell, sum(n)::BIGINT AS departures
    FROM (SELECT source AS cell, n FROM flows UNION ALL SELECT target, 0 FROM flows) GROUP BY 1
), walks(steps, cell, mass) AS (
    SELECT 0, cell, 1::DOUBLE FROM cells
    UNION ALL
    SELECT steps + 1, target, sum(mass * chance) FROM walks JOIN flows ON source = cell
    WHERE steps < 180 GROUP BY ALL
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, departures, sum(mass) / sum(sum(mass)) OVER () AS score
FROM walks JOIN cells USING (cell) GROUP BY cell, departures"""
