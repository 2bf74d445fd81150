"""Read and validate GeoJSON.

Documents are parsed one nesting level at a time, with nested members kept as raw JSON until needed. As a result,
collections are not subject to the size limit on parsed values, a malformed feature does not affect the others, and
duplicate keys resolve to the last value. IDs and properties use Spark's ``variant`` type, which distinguishes the
number 3 from the string "3".
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.ordering import with_global_row_number
from kerbside.functions.planar import POLYGONS_TYPE

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"""
_GEOMETRY_SCHEMA = "type string, coordinates string, geometries string"
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Once extracted as raw text, a string containing JSON is indistinguishable from nested JSON. Such strings are
# prefixed with this Unicode noncharacter during parsing.
_SENTINEL = "\ufdd0"
_QUOTE_BEFORE_JSON_PATTERN = r'(?<!\\)"(?=\s*+[\[{"])'


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _strip_sentinel_sql(json_expr: str) -> str:
    return f"""replace({json_expr}, '"{_SENTINEL}', '"')"""


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_properties_sql(json_expr: str) -> str:
    """Build SQL that parses a JSON object as a variant, deduplicating keys since variants reject duplicates."""
    map_schema = "map<string, string>"
    masked_map = _from_json_sql(
        f"""regexp_replace(object, r'{_STRING_LITERAL_PATTERN}', '""')""", map_schema
    )
    entries = f"""zip_with(map_entries({_from_json_sql("object", map_schema)}), map_values({masked_map}), (entry, blank) ->
        struct(entry.key AS key, IF(blank = '', entry.value::variant, try_parse_json(entry.value)) AS value))"""
    deduplicated = "filter(entries, (entry, i) -> NOT array_contains(slice(entries.key, i + 2, size(entries)), entry.key))"
    rebuilt = f"to_variant_object(map_from_entries({_let_binding_sql('entries', entries, deduplicated)}))"
    return _let_binding_sql(
        "object",
        json_expr,
        f"IF(startswith(object, '{{'), coalesce(try_parse_json(object), {rebuilt}), NULL)",
    )


def _property_sql(name: str, json_type: str, sql_type: str) -> str:
    value = f"try_variant_get(properties, '$.{name}', 'variant')"
    return f"IF(schema_of_variant({value}) = '{json_type}', try_cast({value} AS {sql_type}), NULL)"


def integer_property(name: str) -> Column:
    """Return a feature property if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.expr(_property_sql(name, "BIGINT", "int"))


def text_property(name: str) -> Column:
    """Return a feature property if it is a JSON string, otherwise null."""
    return F.expr(_property_sql(name, "STRING", "string"))


def _rings_are_valid_sql(polygons: str) -> str:
    """Build a predicate checking that every ring is closed and has at least four positions, each with x and y."""
    return f"""(forall(flatten({polygons}), ring ->
        size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)
        AND forall(ring, vertex -> get(vertex, 0) + get(vertex, 1) IS NOT NULL)) IS TRUE)"""


# Normalize ``geometry`` to an array: the direct members of a GeometryCollection, or else the geometry itself.
_MEMBERS_SQL = f"transform({_from_json_sql('geometry.geometries', 'array<string>')}, member -> {_from_json_sql('member', _GEOMETRY_SCHEMA)})"
_SHAPES_SQL = f"""CASE
    WHEN geometry.type = 'GeometryCollection' THEN coalesce({_MEMBERS_SQL}, array(geometry))
    WHEN geometry IS NOT NULL THEN array(geometry) END"""
_IS_POLYGONAL_SQL = "(shape.type IN ('Polygon', 'MultiPolygon')) IS TRUE"
_COORDINATES_SQL = """CASE shape.type
    WHEN 'Polygon' THEN '[' || shape.coordinates || ']' WHEN 'MultiPolygon' THEN shape.coordinates END"""
# Drop the optional elevation from each position.
_POLYGONS_SQL = f"""transform({_from_json_sql(_COORDINATES_SQL, POLYGONS_TYPE)},
    rings -> transform(rings, ring -> transform(ring, vertex -> slice(vertex, 1, 2))))"""

_BOUNDARY_ERROR_CONDITIONS = {
    "missing_code": f"{_property_sql('boroughCode', 'BIGINT', 'int')} IS NULL",
    "missing_borough": f"{_property_sql('borough', 'STRING', 'string')} IS NULL",
    "missing_geometry": "geometry IS NULL",
    "not_polygonal": f"exists({_SHAPES_SQL}, shape -> NOT {_IS_POLYGONAL_SQL})",
    "bad_ring": f"exists({_SHAPES_SQL}, shape -> {_IS_POLYGONAL_SQL} AND NOT {_rings_are_valid_sql(_POLYGONS_SQL)})",
}


def explode_features(
    documents: DataFrame, content_col: str, position: str = "feature_no"
) -> DataFrame:
    """Explode ``content_col`` into one row per feature, with its position and ``id, properties, geometry``.

    Accepts a FeatureCollection, a Feature, or a GeometryCollection, which is treated as one feature without an
    ID or properties. Any other document produces one row at position -1 with null feature columns.
    """
    passthrough_cols = documents.drop(content_col).columns
    marked = f"""regexp_replace({content_col}, r'{_QUOTE_BEFORE_JSON_PATTERN}', '"{_SENTINEL}')"""
    # Spark ignores trailing content after the first JSON value. A wrapper object forces it to parse to the end marker.
    wrapped = """'{"document":' || text || ',"ends":true}'"""
    parsed = _from_json_sql(
        wrapped,
        "document struct<type: string, features: string>, ends boolean, broken string",
    )
    features = f"""CASE IF(parsed.ends AND parsed.broken IS NULL, parsed.document.type, NULL)
        WHEN 'FeatureCollection' THEN {_from_json_sql("parsed.document.features", "array<string>")}
        WHEN 'Feature' THEN array(text)
        WHEN 'GeometryCollection' THEN array('{{"geometry":' || text || '}}') END"""
    feature = _from_json_sql("text", "id variant, properties string, geometry string")
    # Use explode(array(...)) instead of a plain projection so Spark parses each value exactly once.
    return (
        documents.selectExpr(*passthrough_cols, f"explode(array({marked})) AS text")
        .selectExpr(
            *passthrough_cols,
            f"explode(array({_let_binding_sql('parsed', parsed, features)})) AS features",
        )
        .selectExpr(*passthrough_cols, "features", "features IS NULL AS unreadable")
        .selectExpr(
            *passthrough_cols,
            "unreadable",
            "posexplode_outer(features) AS (number, text)",
        )
        .where("unreadable OR number IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            f"coalesce(number, -1) AS {position}",
            f"explode(array({feature})) AS feature",
        )
        .selectExpr(
            *passthrough_cols,
            position,
            f"try_parse_json(nullif({_strip_sentinel_sql('to_json(feature.id)')}, 'null')) AS id",
            f"{_parse_properties_sql(_strip_sentinel_sql('feature.properties'))} AS properties",
            f"{_from_json_sql('feature.geometry', _GEOMETRY_SCHEMA)} AS geometry",
        )
    )


def explode_shapes(features: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """Explode ``geometry`` into one row per member, with ``member_no, geometry_type, polygons``.

    Members other than a Polygon or MultiPolygon with valid rings are dropped, as are features without geometry.
    Set ``keep_unusable`` to retain both with null ``polygons``.
    """
    shapes = (
        features.selectExpr(
            "*", f"posexplode_outer({_SHAPES_SQL}) AS (member_no, shape)"
        )
        .selectExpr(
            "*",
            "shape.type AS geometry_type",
            f"explode(array({_POLYGONS_SQL})) AS polygons",
        )
        .drop("geometry", "shape")
    )
    is_valid = _rings_are_valid_sql("polygons")
    if keep_unusable:
        return shapes.withColumn("polygons", F.expr(f"IF({is_valid}, polygons, NULL)"))
    return shapes.where(is_valid)


def find_boundary_errors(features: DataFrame) -> DataFrame:
    """Validate features as borough boundaries and return one row per error, named in the ``problem`` column."""
    checks = ", ".join(
        f"IF({condition}, '{error_code}', NULL)"
        for error_code, condition in _BOUNDARY_ERROR_CONDITIONS.items()
    )
    errors = (
        f"IF(feature_no < 0, array('unreadable_file'), array_compact(array({checks})))"
    )
    return features.selectExpr(
        "* EXCEPT (id, properties, geometry)", f"explode({errors}) AS problem"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one GeoJSON document and return its features with their source ``file``."""
    files = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file", "value"
    )
    return explode_features(files, "value")


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited Features, assigning ``feature_no`` sequentially across files in name order."""
    return _parse_line_features(_read_lines(spark, path))


def read_collection_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection in the splittable, one-member-per-line layout written by ``geojson_export``.

    Each geometry in a GeometryCollection becomes a separate feature without an ID or properties.
    """
    lines = _read_lines(spark, path).where(
        ~F.col("value").endswith("[") & (F.col("value") != "]}")
    )
    member = F.ltrim("value", F.lit(","))
    wrapped = F.concat(F.lit('{"type":"Feature","geometry":'), member, F.lit("}"))
    feature = F.when(member.startswith('{"type":"Feature",'), member).otherwise(wrapped)
    return _parse_line_features(lines.withColumn("value", feature))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS in_block",
        "value",
    )


def _parse_line_features(lines: DataFrame) -> DataFrame:
    numbered_lines = with_global_row_number(
        lines, ["file_path", "file_block_start"], ["in_block"], "line_no"
    )
    documents = numbered_lines.selectExpr("line_no - 1 AS feature_no", "value")
    return explode_features(documents, "value", position="in_line").drop("in_line")
