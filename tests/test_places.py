"""Districts around points, map tiles: reference SQL and worked examples."""

import os

import pytest

from plotwise.operators import places
from plotwise.plans import reports, reports_sql
from tests.oracle import assert_same, duck

CASES = [
    (reports.verify_listing_districts, reports_sql.LISTING_DISTRICTS),
    (reports.listing_map_tiles, reports_sql.MAP_TILES),
]
OUTLINE = "[[0,0],[4,0],[4,4],[0,4]]"
HOLE = "[[1,1],[1,3],[3,3],[3,1],[1,1]]"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(folder)
    found = job(spark, folder)
    columns = [d[0] for d in con.sql(sql).description]
    assert sorted(found.columns) == sorted(columns)
    assert_same(found.select(*columns), con, sql)


def test_points_in_holes_on_edges_and_in_overlaps(spark):
    features = [
        ("f", 0, "A", "Polygon", f"[{OUTLINE},{HOLE}]"),
        ("f", 1, "B", "MultiPolygon", "[[[[9,9],[9,8],[8,8],[9,9]]],[[[2,2],[6,2],[6,2.5],[2,2.5],[2,2]]]]"),
        ("f", 2, None, "Polygon", f"[{OUTLINE}]"),
        ("f", 3, "C", "Point", "[7,7]"),
    ]
    selected = spark.createDataFrame(features, "shape_file string, position int, district_name string, geometry_type string, coordinates string")
    # lon, lat and the district they lie in
    points = [
        (0.5, 0.5, "A"), (2.0, 2.9, None), (1.0, 2.0, None), (4.0, 2.0, "A"), (3.5, 2.2, "A"), (2.5, 2.2, "B"), (5.0, 2.5, "B"),
        (4.0, 4.0, "A"), (4.0 + 5e-10, 3.5, "A"), (4.001, 3.5, None), (8.9, 8.5, "B"), (7.0, 7.0, None), (-1.0, 2.0, None), (None, 2.0, None),
    ]
    rows = [(str(i), 1 if i % 2 else None, x, y) for i, (x, y, _) in enumerate(points)]
    listings = spark.createDataFrame(rows, "url_id string, district_id int, lon double, lat double")
    names = spark.createDataFrame([(1, "A")], "district_id int, district_name string")
    found = {int(r.url_id): r for r in places.locate_listings(listings, names, selected).collect()}
    assert [found[i].located_district for i in range(len(points))] == [p[2] for p in points]
    assert [found[i].verdict for i in (0, 3, 5, 9, 13, 12)] == ["unstated", "match", "mismatch", "outside", "no_point", "no_point"]


def test_a_tile_holds_what_its_four_parts_hold(spark):
    points = [(21.0285, 105.8542, 5.0, 50.0), (21.0286, 105.8543, 9.0, 60.0), (-33.9, -70.6, None, 80.0), (-1.0, 100.0, 2.0, 20.0), (86.0, 1.0, 2.0, 20.0)]
    tiles = places.map_tiles(spark.createDataFrame(points, "lat double, lon double, price double, area double")).collect()
    held = {(t.zoom, t.x, t.y): t.listings for t in tiles}
    assert held[11, 1626, 901] == 2
    assert next(t.median_price_per_m2 for t in tiles if (t.zoom, t.x, t.y) == (11, 1626, 901)) == pytest.approx(125)
    for (zoom, x, y), n in held.items():
        if zoom < 16:
            assert n == sum(held.get((zoom + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
