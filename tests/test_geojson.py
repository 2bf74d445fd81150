"""Tests for reading, validating and writing GeoJSON. The malformed documents are synthetic."""

import json

from kerbside.sources import geojson
from kerbside.sources.tables import create_small_df
from kerbside.spatial.zones import to_boroughs, with_priority
from tests.builders import (
    make_boroughs_df,
    box,
    feature_collection,
    feature,
    multi_polygon,
    polygon,
)
from tests.comparison import assert_same_rows

SQUARE = polygon(box(0.0, 0.0, 1.0, 1.0))
POINT = {"type": "Point", "coordinates": [0, 0]}
BOROUGH_PROPERTIES = {"boroughCode": 1, "borough": "Höhe"}
VALID_FEATURE = feature(SQUARE, **BOROUGH_PROPERTIES)


def geometry_collection(*geometries):
    return {"type": "GeometryCollection", "geometries": list(geometries)}


# Each case is a document, its expected (feature, member) rows and its expected (feature, error) rows.
DOCUMENT_CASES = [
    (VALID_FEATURE, [(0, 0)], []),
    (feature_collection(), [], []),
    (
        feature_collection(feature(None, **BOROUGH_PROPERTIES), VALID_FEATURE),
        [(1, 0)],
        [(0, "missing_geometry")],
    ),
    (
        feature_collection(None),
        [],
        [(0, "missing_code"), (0, "missing_borough"), (0, "missing_geometry")],
    ),
    (
        geometry_collection(POINT, SQUARE),
        [(0, 1)],
        [(0, "missing_code"), (0, "missing_borough"), (0, "not_polygonal")],
    ),
    (
        feature(
            geometry_collection(geometry_collection(SQUARE), None), **BOROUGH_PROPERTIES
        ),
        [],
        [(0, "not_polygonal")],
    ),
    (feature(geometry_collection(), **BOROUGH_PROPERTIES), [], []),
    (
        feature(SQUARE, boroughCode="1", Borough="x"),
        [(0, 0)],
        [(0, "missing_code"), (0, "missing_borough")],
    ),
    (
        feature(SQUARE, boroughCode=1.0, borough=7),
        [(0, 0)],
        [(0, "missing_code"), (0, "missing_borough")],
    ),
    (
        feature(polygon(box(0, 0, 1, 1)[:-1]), **BOROUGH_PROPERTIES),
        [],
        [(0, "bad_ring")],
    ),
    (
        feature(
            multi_polygon([box(0, 0, 1, 1)], [[[0, 0], [1, 1], [0, 0]]]),
            **BOROUGH_PROPERTIES,
        ),
        [],
        [(0, "bad_ring")],
    ),
    (
        feature(polygon([[0, 0], [1], [1, 1], [0, 0]]), **BOROUGH_PROPERTIES),
        [],
        [(0, "bad_ring")],
    ),
    (feature({"type": "Polygon"}, **BOROUGH_PROPERTIES), [], [(0, "bad_ring")]),
    (feature(polygon(box(0, 0, True, 1)), **BOROUGH_PROPERTIES), [], [(0, "bad_ring")]),
    (feature(polygon(box(0, 0, "1", 1)), **BOROUGH_PROPERTIES), [], [(0, "bad_ring")]),
    (feature(json.dumps(SQUARE), **BOROUGH_PROPERTIES), [], [(0, "not_polygonal")]),
    (feature("", **BOROUGH_PROPERTIES), [], [(0, "not_polygonal")]),
    (
        feature(SQUARE, boroughCode=3_000_000_000, borough="x"),
        [(0, 0)],
        [(0, "missing_code")],
    ),
    (
        VALID_FEATURE | {"features": 5, "properties": json.dumps(BOROUGH_PROPERTIES)},
        [(0, 0)],
        [(0, "missing_code"), (0, "missing_borough")],
    ),
]
VALID_FEATURE_JSON = json.dumps(VALID_FEATURE)
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "upload failed",
    json.dumps(SQUARE),
    VALID_FEATURE_JSON[:-9],
    VALID_FEATURE_JSON + " x",
    f"{VALID_FEATURE_JSON},{VALID_FEATURE_JSON}",
]
MALFORMED_DOCUMENTS += [
    VALID_FEATURE_JSON + "}",
    VALID_FEATURE_JSON[:-1],
    VALID_FEATURE_JSON.replace('"', "'"),
    VALID_FEATURE_JSON.replace("1.0", "NaN"),
    json.dumps(VALID_FEATURE_JSON),
    f"[{VALID_FEATURE_JSON}]",
]


def test_extracts_shapes_and_reports_errors_for_edge_case_documents(spark):
    cases = [
        (json.dumps(document, indent=1), *expected)
        for document, *expected in DOCUMENT_CASES
    ]
    cases += [(text, [], [(-1, "unreadable_file")]) for text in MALFORMED_DOCUMENTS]
    files_df = create_small_df(
        spark,
        [(i, case[0]) for i, case in enumerate(cases)],
        "file_id long, content string",
    )
    features_df = geojson.explode_features(files_df, "content")
    assert_same_rows(
        geojson.explode_shapes(features_df).select(
            "file_id", "feature_no", "member_no"
        ),
        [(i, *shape) for i, (_, shapes, _) in enumerate(cases) for shape in shapes],
    )
    assert_same_rows(
        geojson.find_boundary_errors(features_df),
        [(i, *error) for i, (_, _, errors) in enumerate(cases) for error in errors],
    )


def test_priority_is_by_code_then_area_then_file_order(spark):
    shapes = [
        (2, polygon(box(-74.1, 40.1, -73.8, 40.4), box(-74.0, 40.2, -73.9, 40.3))),
        (1, polygon(box(-73.3, 40.7, -73.2, 40.8)[::-1])),
        (1, polygon(box(-74.1, 40.1, -74.0, 40.2))),
        (1, multi_polygon([box(0, 0, 0.1, 0.1)], [box(1, 1, 1.1, 1.1)[::-1]])),
    ]
    boroughs_df = make_boroughs_df(
        spark, [feature(shape, boroughCode=code, borough="x") for code, shape in shapes]
    )
    assert_same_rows(
        with_priority(boroughs_df).select("feature_no", "area", "priority"),
        [(0, 0.08, 4), (1, 0.01, 2), (2, 0.01, 3), (3, 0.02, 1)],
    )


EXPORT_FEATURES = [
    feature(SQUARE, name='Señal "7" \\ 北', floors=3, tags=["a", {"b": None}])
    | {"id": 7},
    feature(multi_polygon([box(0.1, 1e-7, 1 / 3, 2.0)[::-1]])) | {"id": "7"},
    feature(SQUARE) | {"properties": None},
] * 4


def read_part_files(directory):
    return "".join(
        part_file.read_text() for part_file in sorted(directory.glob("part-*"))
    )


def test_parses_duplicate_keys_3d_coordinates_and_json_like_strings(spark):
    polygon_3d_json = json.dumps(polygon([[*vertex, 7] for vertex in box(0, 0, 1, 1)]))
    properties = '{"name": 1, "n": {"a": 1, "a": 2}, "boroughCode": 2, "name": "[\\"3\\"]", "borough": "5", "x": ""}'
    duplicate_keys_json = f'{{"id": "{{}}", "geometry": null, "properties": {properties}, "geometry": {polygon_3d_json}}}'
    content = f'{{"type": "FeatureCollection", "features": [{duplicate_keys_json}, {VALID_FEATURE_JSON}]}}'
    zones_df = to_boroughs(
        geojson.explode_features(
            create_small_df(spark, [(content,)], "content string"), "content"
        )
    )
    assert_same_rows(
        zones_df.select("feature_id", "code", "borough", "name", "polygons"),
        [
            ("{}", 2, "5", '["3"]', [SQUARE["coordinates"]]),
            (None, 1, "Höhe", None, [SQUARE["coordinates"]]),
        ],
    )
