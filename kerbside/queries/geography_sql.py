"""DuckDB SQL reference implementations of the ``geography`` queries."""

from kerbside.queries.activity_sql import RIDE_ORDER
from kerbside.queries.shared_sql import (
    BOROUGH_CTES,
    DISTRICT_CTES,
    LABELLED_TRIPS,
    RANKED_BOROUGHS,
    TYPED_TRIPS,
    trip_endpoints_sql,
    point_in_polygon_sql,
    polygons_sql,
    zone_ctes,
)

_UPLOAD_TABLES = f"""
documents AS MATERIALIZED (
    SELECT file_id, CASE (document ->> 'type')
        WHEN 'FeatureCollection' THEN TRY_CAST(document -> 'features' AS JSON[])
        WHEN 'Feature' THEN [document]
        WHEN 'GeometryCollection' THEN [json_object('geometry', document)] END AS features
    FROM (SELECT file_id, IF(json_valid(content), content, NULL)::JSON AS document FROM geo_files)
), features AS MATERIALIZED (
    SELECT *, feature -> 'geometry' AS geometry, coalesce(json_type(geometry), 'NULL') <> 'NULL' AS has_geometry,
           json_type(feature, '$.properties.boroughCode') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(feature ->> '$.properties.boroughCode' AS INT) IS NOT NULL AS has_code,
           coalesce(json_type(feature, '$.properties.borough') = 'VARCHAR', false) AS has_borough
    FROM (
        SELECT file_id, generate_subscripts(features, 1)::INT - 1 AS feature_no, unnest(features) AS feature
        FROM documents
    )
), members AS MATERIALIZED (
    SELECT *, coalesce((shape ->> 'type') IN ('Polygon', 'MultiPolygon'), false) AS polygonal,
           {polygons_sql("shape")} AS polygons,
           coalesce(len([r FOR r IN flatten(polygons) IF len(r) < 4 OR r[1] <> r[-1]]) = 0, false) AS sound
    FROM (
        SELECT *, generate_subscripts(shapes, 1)::INT - 1 AS member_no, unnest(shapes) AS shape FROM (
            SELECT *, IF((geometry ->> 'type') = 'GeometryCollection', geometry -> '$.geometries[*]', [geometry])
                AS shapes
            FROM features WHERE has_geometry
        )
    )
)"""

GEOJSON_SCAN = f"""
WITH {_UPLOAD_TABLES}
SELECT file_id, feature_no, member_no, feature ->> 'id' AS feature_id,
       CASE WHEN has_code THEN TRY_CAST(feature ->> '$.properties.boroughCode' AS INT) END AS code,
       CASE WHEN has_borough THEN feature ->> '$.properties.borough' END AS borough,
       CASE WHEN json_type(feature, '$.properties.name') = 'VARCHAR' THEN feature ->> '$.properties.name' END AS name,
       polygons
FROM members WHERE polygonal AND sound"""

GEOJSON_VALIDATION = f"""
WITH {_UPLOAD_TABLES}
SELECT file_id, -1 AS feature_no, 'unreadable_file' AS problem FROM documents WHERE features IS NULL
UNION SELECT file_id, feature_no, 'missing_code' FROM features WHERE NOT has_code
UNION SELECT file_id, feature_no, 'missing_borough' FROM features WHERE NOT has_borough
UNION SELECT file_id, feature_no, 'missing_geometry' FROM features WHERE NOT has_geometry
UNION SELECT file_id, feature_no, 'not_polygonal' FROM members WHERE NOT polygonal
UNION SELECT file_id, feature_no, 'bad_ring' FROM members WHERE polygonal AND NOT sound"""

GEOJSON_EXPORT = f"""
WITH {DISTRICT_CTES}
SELECT form, (row_number() OVER (PARTITION BY form ORDER BY zone_id))::INT - 1 AS position,
       IF(described, feature_id, NULL) AS feature_id, IF(described, properties ->> 'kind', NULL) AS kind,
       IF(described, properties ->> 'name', NULL) AS name, polygons
FROM district_shapes,
     (VALUES ('features', true), ('feature_collection', true), ('geometry_collection', false)) forms(form, described)"""

BOROUGH_PRIORITY = f"WITH {BOROUGH_CTES} {RANKED_BOROUGHS}"

TRIP_BOROUGH_LOOKUP = f"""
SELECT medallion, hack_license, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
       dropoff_latitude, pickup_borough, dropoff_borough
FROM ({LABELLED_TRIPS})"""

_TRIP_END_TABLES = f"""
{BOROUGH_CTES}, trips AS MATERIALIZED ({TYPED_TRIPS}),
ends AS MATERIALIZED (
    SELECT x, y, count(*) FILTER (starts) AS pickups, count(*) FILTER (NOT starts) AS dropoffs
    FROM {trip_endpoints_sql("trips")} WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
)"""

POINTS_OUTSIDE_BOROUGHS = f"""
WITH {_TRIP_END_TABLES}
SELECT x AS longitude, y AS latitude, pickups, dropoffs
FROM ends ANTI JOIN (FROM ({point_in_polygon_sql("ends", "borough")}) WHERE enclosed OR gap <= 1e-12) USING (x, y)"""

POINTS_ON_BOUNDARIES = f"""
WITH {_TRIP_END_TABLES}
SELECT x AS longitude, y AS latitude, zone_id AS feature_no, properties ->> 'borough' AS borough, pickups, dropoffs
FROM ends JOIN ({point_in_polygon_sql("ends", "borough")}) USING (x, y) JOIN borough_shapes USING (zone_id) WHERE gap <= 1e-12"""

PICKUPS_NEAR_BOROUGHS = f"""
WITH {_TRIP_END_TABLES}
SELECT x AS longitude, y AS latitude, zone_id AS feature_no, properties ->> 'borough' AS borough,
       IF(enclosed OR gap <= 1e-12, 0, gap) AS distance, pickups
FROM ends JOIN ({point_in_polygon_sql("ends WHERE pickups > 0", "borough", 0.005)}) USING (x, y)
JOIN borough_shapes USING (zone_id) WHERE distance <= 0.005 + 1e-12"""

OFFSHORE_PICKUPS = f"""
FROM ({PICKUPS_NEAR_BOROUGHS}) SEMI JOIN (FROM ({LABELLED_TRIPS}) WHERE pickup_borough = 'NA')
ON longitude = pickup_longitude AND latitude = pickup_latitude
QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY round(distance, 12), feature_no) = 1"""

_PICKUPS = "(SELECT pickup_longitude AS x, pickup_latitude AS y FROM rides)"
_RIDES_BY_PICKUP_DISTRICT = f"""
rides JOIN (FROM ({point_in_polygon_sql(_PICKUPS, "district")}) WHERE inside) ON x = pickup_longitude AND y = pickup_latitude"""

BOUNDARY_UPLOAD_IMPACT = f"""
WITH {_UPLOAD_TABLES}, uploads AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, feature_no, member_no) AS zone_id, file_id,
           json_object('properties', feature -> 'properties', 'geometry', shape) AS feature
    FROM members ANTI JOIN ({GEOJSON_VALIDATION}) USING (file_id)
), {zone_ctes("upload", "uploads", "zone_id")}, claims AS (
    SELECT x, y, file_id, properties ->> 'borough' AS new_borough
    FROM ({point_in_polygon_sql(_PICKUPS, "upload")}) JOIN upload_zones USING (zone_id) JOIN uploads USING (zone_id) WHERE inside
    QUALIFY row_number() OVER (
        PARTITION BY x, y, file_id ORDER BY (properties ->> 'boroughCode')::INT, area DESC, zone_id) = 1
)
SELECT file_id, pickup_borough, new_borough, count(*) AS rides, sum(taxi_revenue) AS sum_taxi_revenue
FROM rides JOIN claims ON x = pickup_longitude AND y = pickup_latitude GROUP BY 1, 2, 3"""

PICKUPS_WITHIN_DISTRICTS = f"""
WITH {DISTRICT_CTES}
SELECT medallion, hack_license, pickup_datetime, zone_id AS district_id, properties ->> 'kind' AS kind
FROM {_RIDES_BY_PICKUP_DISTRICT} JOIN district_shapes USING (zone_id)"""

WEEKLY_SPEED_BY_DISTRICT = f"""
WITH {DISTRICT_CTES}
SELECT zone_id AS district_id, (dayofweek(pickup_datetime) + 1)::INT AS day_week, hour(pickup_datetime)::INT AS hour,
       count(*) AS rides, avg(average_speed_kmh) AS avg_speed_kmh,
       avg_speed_kmh / nullif(any_value(overall), 0) AS relative_speed
FROM (SELECT *, avg(average_speed_kmh) OVER (PARTITION BY zone_id) AS overall FROM {_RIDES_BY_PICKUP_DISTRICT})
GROUP BY 1, 2, 3"""

_QUARTER_TABLES = f"""
{DISTRICT_CTES}, quarters AS MATERIALIZED (
    SELECT x, y, min(zone_id) AS district_id
    FROM ({point_in_polygon_sql(trip_endpoints_sql("rides"), "district")}) JOIN district_shapes USING (zone_id)
    WHERE inside AND (properties ->> 'kind') = 'quarter' GROUP BY x, y
)"""

DISTRICT_FLOWS = f"""
WITH {_QUARTER_TABLES}
SELECT p.district_id AS pickup_district, d.district_id AS dropoff_district, count(*) AS rides,
       avg(trip_time_in_secs) AS avg_trip_time_in_secs, sum(taxi_revenue) AS sum_taxi_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY p.district_id) AS origin_share
FROM rides
JOIN quarters p ON p.x = pickup_longitude AND p.y = pickup_latitude
JOIN quarters d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
GROUP BY 1, 2"""

BEST_DISTRICTS_TO_WAIT = f"""
WITH {_QUARTER_TABLES}, waited AS (
    SELECT *, date_diff('second', dropoff_datetime, lead(pickup_datetime) OVER (
        PARTITION BY hack_license ORDER BY {RIDE_ORDER}, dropoff_longitude, dropoff_latitude
    )) AS wait
    FROM rides
), means AS (
    SELECT (hour(dropoff_datetime) // 6)::INT AS day_period, district_id, count(*) AS waits, avg(wait) AS average_wait
    FROM waited JOIN quarters ON x = dropoff_longitude AND y = dropoff_latitude
    WHERE wait BETWEEN 1 AND 14399 GROUP BY 1, 2 HAVING waits >= 10
)
SELECT day_period, (row_number() OVER (PARTITION BY day_period ORDER BY average_wait, district_id))::INT AS rank,
       district_id, waits, average_wait
FROM means QUALIFY rank <= 5"""


def _subsegment_midpoints_sql(lines: str, zone_prefix: str) -> str:
    """Build SQL that splits lines at each nearby zone's edges and returns each subsegment's midpoint ``x, y``.

    ``lines`` must have the columns ``line_no, ax, ay, bx, by_``.
    """
    cross_product = "nullif((bx - ax) * (y2 - y1) - (by_ - ay) * (x2 - x1), 0)"
    line_fraction = f"((x1 - ax) * (y2 - y1) - (y1 - ay) * (x2 - x1)) / {cross_product}"
    edge_fraction = (
        f"((x1 - ax) * (by_ - ay) - (y1 - ay) * (bx - ax)) / {cross_product}"
    )
    return f"""
    WITH near AS MATERIALIZED (
        SELECT l.*, zone_id FROM {lines} l JOIN {zone_prefix}_zones
        ON least(ax, bx) <= xmax AND greatest(ax, bx) >= xmin AND least(ay, by_) <= ymax AND greatest(ay, by_) >= ymin
    ), cuts AS (
        SELECT near.*, least(greatest({line_fraction}, 0), 1) AS cut FROM near JOIN {zone_prefix}_edges USING (zone_id)
        WHERE {line_fraction} BETWEEN 0 AND 1 AND {edge_fraction} BETWEEN -1e-9 AND 1 + 1e-9
        UNION SELECT *, unnest([0, 1]) FROM near
    )
    SELECT *, ax + middle * (bx - ax) AS x, ay + middle * (by_ - ay) AS y FROM (
        SELECT *, lead(cut) OVER (PARTITION BY line_no, zone_id ORDER BY cut) - cut AS span, cut + span / 2 AS middle
        FROM cuts
    ) WHERE span > 1e-9"""


_CROSSING_TABLES = f"""
{DISTRICT_CTES}, numbered AS MATERIALIZED (SELECT row_number() OVER () AS line_no, * FROM rides),
lines AS (
    SELECT line_no, pickup_longitude AS ax, pickup_latitude AS ay, dropoff_longitude AS bx, dropoff_latitude AS by_
    FROM numbered
), middles AS MATERIALIZED ({_subsegment_midpoints_sql("lines", "district")}),
ends_inside AS MATERIALIZED (FROM ({point_in_polygon_sql(trip_endpoints_sql("rides"), "district")}) WHERE inside),
crossings AS (
    SELECT line_no, zone_id, ax, ay, bx, by_
    FROM middles LEFT JOIN ({point_in_polygon_sql("middles", "district", per_zone=True)}) USING (x, y, zone_id)
    GROUP BY ALL HAVING bool_or(inside) AND bool_or(coalesce(NOT enclosed AND gap > 1e-12, true))
), flagged AS (
    SELECT line_no, c.zone_id, p.x IS NOT NULL AS pickup_inside, d.x IS NOT NULL AS dropoff_inside
    FROM crossings c
    LEFT JOIN ends_inside p ON p.zone_id = c.zone_id AND p.x = ax AND p.y = ay
    LEFT JOIN ends_inside d ON d.zone_id = c.zone_id AND d.x = bx AND d.y = by_
)"""

RIDES_CROSSING_DISTRICTS = f"""
WITH {_CROSSING_TABLES}
SELECT zone_id AS district_id, count(line_no) AS crossing_rides,
       count(line_no) FILTER (NOT pickup_inside AND NOT dropoff_inside) AS through_rides
FROM district_shapes LEFT JOIN flagged USING (zone_id) GROUP BY 1"""

RIDE_DISTRICT_CROSSINGS = f"""
WITH {_CROSSING_TABLES}
SELECT medallion, hack_license, pickup_datetime, zone_id AS district_id, pickup_inside, dropoff_inside
FROM flagged JOIN numbered USING (line_no)"""


def _spatial_relations_sql(left: str, right: str) -> str:
    """Build SQL that classifies spatial relations by testing a point on each side of every boundary subsegment."""

    def probe_points_sql(source_prefix: str, other_prefix: str, id_columns: str) -> str:
        edges = f"""(
            SELECT zone_id AS owner, row_number() OVER () AS line_no, x1 AS ax, y1 AS ay, x2 AS bx, y2 AS by_
            FROM {source_prefix}_edges)"""
        offset = "side * 1e-10 / sqrt(pow(bx - ax, 2) + pow(by_ - ay, 2))"
        return f"""
        SELECT {id_columns}, IF(side = 0, ax, x - (by_ - ay) * {offset}) AS x, IF(side = 0, ay, y + (bx - ax) * {offset}) AS y
        FROM ({_subsegment_midpoints_sql(edges, other_prefix)}), (VALUES (-1), (0), (1)) sides(side)"""

    def exceeds_bbox_sql(a: str, b: str) -> str:
        return " OR ".join(
            f"{a}.{axis}min < {b}.{axis}min OR {a}.{axis}max > {b}.{axis}max"
            for axis in "xy"
        )

    def probe_containment_sql(zone_prefix: str, id_column: str) -> str:
        return point_in_polygon_sql(
            f"(SELECT x, y, {id_column} AS zone_id FROM probes)",
            zone_prefix,
            per_zone=True,
        )

    return f"""
    WITH probes AS MATERIALIZED (
        {probe_points_sql(left, right, "owner AS left_id, zone_id AS right_id")}
        UNION {probe_points_sql(right, left, "zone_id, owner")}
    ), sides AS (
        SELECT left_id, right_id, l.inside AS in_left, r.inside AS in_right,
               coalesce(l.enclosed OR l.gap <= 1e-12, false) AS on_left,
               coalesce(r.enclosed OR r.gap <= 1e-12, false) AS on_right
        FROM probes p
        LEFT JOIN ({probe_containment_sql(left, "left_id")}) l ON l.x = p.x AND l.y = p.y AND l.zone_id = left_id
        LEFT JOIN ({probe_containment_sql(right, "right_id")}) r ON r.x = p.x AND r.y = p.y AND r.zone_id = right_id
    ), found AS (
        SELECT left_id, right_id, count(*) FILTER (in_left AND in_right) > 0 AS interiors_meet,
               count(*) FILTER ((in_left AND NOT on_right) OR {exceeds_bbox_sql("l", "r")}) > 0 AS left_out,
               count(*) FILTER ((in_right AND NOT on_left) OR {exceeds_bbox_sql("r", "l")}) > 0 AS right_out
        FROM sides JOIN {left}_zones l ON l.zone_id = left_id JOIN {right}_zones r ON r.zone_id = right_id
        GROUP BY 1, 2 HAVING bool_or(on_left AND on_right)
    )
    SELECT left_id, right_id,
           CASE WHEN NOT interiors_meet THEN 'touches' WHEN left_out AND right_out THEN 'overlaps'
                WHEN left_out THEN 'contains' WHEN right_out THEN 'within' ELSE 'equals' END AS relation
    FROM found"""


DISTRICT_OVERLAPS = f"""
WITH {DISTRICT_CTES}
SELECT left_id AS district_a, right_id AS district_b FROM ({_spatial_relations_sql("district", "district")})
WHERE left_id < right_id AND relation = 'overlaps'"""

DISTRICT_BOROUGH_RELATIONS = f"""
WITH {DISTRICT_CTES}, {BOROUGH_CTES}
SELECT left_id AS district_id, right_id AS feature_no, relation FROM ({_spatial_relations_sql("district", "borough")})"""
