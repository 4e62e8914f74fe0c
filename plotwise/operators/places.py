"""Where listings lie: the district around a point, and map tiles.

Boundaries are cut into level bands. A band's row holds the edges that cross it,
polygon by polygon, so each listing meets one row and is tested against the few edges
at its own latitude. Listings are not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import merge_district_halves
from plotwise.operators.common import sized
from plotwise.operators.quantiles import exact_quantiles

BAND = 0.01  # height of a band in degrees
ON_EDGE = 1e-9  # points this close to a ring, in degrees, lie on it
UNKNOWN = -1.0
ZOOMS = range(8, 17)


def _band(lat: Column) -> Column:
    return F.floor(lat / BAND)


def boundary_bands(selected: DataFrame) -> DataFrame:
    """`band, polygons`: for each band the polygons that cross it, in order of file and
    position, each with its rings as lists of edges. Features without a district name or
    an area are left out."""
    many = "array<array<array<array<double>>>>"
    polygons = F.when(F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", many)).when(
        F.col("geometry_type") == "Polygon", F.from_json(F.concat(F.lit("["), "coordinates", F.lit("]")), many)
    )
    rings = (
        selected.where("district_name is not null")
        .select("shape_file", "position", "district_name", F.posexplode(polygons).alias("polygon", "rings"))
        .select("shape_file", "position", "district_name", "polygon", F.posexplode("rings").alias("ring", "points"))
    )
    # the edge after the last point leads back to the first; it has no length in a closed ring
    follower = lambda i: F.get(F.col("points"), (i + 1) % F.size("points"))
    edge = lambda p, i: F.struct(p[0].alias("x1"), p[1].alias("y1"), follower(i)[0].alias("x2"), follower(i)[1].alias("y2"))
    edges = rings.select("shape_file", "position", "district_name", "polygon", "ring", F.explode(F.transform("points", edge)).alias("edge"))
    lowest, highest = F.least("edge.y1", "edge.y2") - ON_EDGE, F.greatest("edge.y1", "edge.y2") + ON_EDGE
    polygon = ["shape_file", "position", "polygon", "district_name"]
    return (
        edges.withColumn("band", F.explode(F.sequence(_band(lowest), _band(highest))))
        .groupBy("band", *polygon, "ring")
        .agg(F.collect_list("edge").alias("edges"))
        .groupBy("band", *polygon)
        .agg(F.sort_array(F.collect_list(F.struct("ring", "edges"))).alias("rings"))
        .groupBy("band")
        .agg(F.sort_array(F.collect_list(F.struct(*polygon, "rings"))).alias("polygons"))
    )


def _in_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside a ring (a line from it to the east crosses the ring an
    odd number of times) or on it."""

    def crossed(e):
        return ((e.y1 > y) != (e.y2 > y)) & (x < (e.x2 - e.x1) * (y - e.y1) / F.nullif(e.y2 - e.y1, F.lit(0.0)) + e.x1)

    def touched(e):
        dx, dy = e.x2 - e.x1, e.y2 - e.y1
        along = ((x - e.x1) * dx + (y - e.y1) * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0))
        at = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
        return F.hypot(x - e.x1 - at * dx, y - e.y1 - at * dy) <= ON_EDGE

    return (F.size(F.filter(edges, crossed)) % 2 == 1) | F.exists(edges, touched)


def locate_listings(listings: DataFrame, names: DataFrame, selected: DataFrame) -> DataFrame:
    """`url_id, stated_district, located_district, verdict` for every listing: the district
    it is filed under, the one its point lies in (the first if boundaries overlap), and
    whether they agree."""
    known = names.dropna(subset=["district_id"]).groupBy("district_id").agg(F.min("district_name").alias("stated"))
    pointless = F.lit(False)
    for c in ("lat", "lon"):
        pointless = pointless | F.col(c).isNull() | F.isnan(c) | (F.col(c) == UNKNOWN)
    lon, lat = F.col("lon"), F.col("lat")

    def holds(polygon):
        # the outline is ring 0; a band may hold edges of it only, or none of a hole
        outline = F.exists(polygon.rings, lambda r: (r.ring == 0) & _in_ring(r.edges, lon, lat))
        return outline & ~F.exists(polygon.rings, lambda r: (r.ring > 0) & _in_ring(r.edges, lon, lat))

    placed = (
        listings.select("url_id", "district_id", "lat", "lon", pointless.alias("pointless"))
        .withColumn("band", F.when(~F.col("pointless"), _band(lat)))
        .join(sized(boundary_bands(selected)), "band", "left")
        .join(sized(known), "district_id", "left")
        .select(
            "url_id", "pointless", merge_district_halves(F.col("stated")).alias("stated_district"),
            F.get(F.filter("polygons", holds), F.lit(0)).district_name.alias("located_district"),
        )
    )
    verdict = (
        F.when(F.col("pointless"), "no_point")
        .when(F.col("located_district").isNull(), "outside")
        .when(F.col("stated_district").isNull(), "unstated")
        .when(F.col("stated_district") == F.col("located_district"), "match")
        .otherwise("mismatch")
    )
    return placed.select("url_id", "stated_district", "located_district", verdict.alias("verdict"))


def map_tiles(points: DataFrame) -> DataFrame:
    """`zoom, x, y, listings, median_price_per_m2`: web map tiles with the number of
    listings in them and their median price per m² (million VND), where any has one.

    Points are counted once per smallest tile and price; a larger tile adds up its parts.
    """
    deepest = max(ZOOMS)
    lat = F.radians("lat")
    across = (F.col("lon") + 180) / 360
    down = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    priced = F.lit(True)
    for c in ("price", "area"):
        priced = priced & (F.col(c) > 0) & (F.col(c) < float("inf"))
    on_map = points.where("lat between -85 and 85 and lon >= -180 and lon < 180 and lat <> -1 and lon <> -1")
    counts = on_map.groupBy(
        F.floor(across * 2**deepest).alias("x0"), F.floor(down * 2**deepest).alias("y0"),
        F.when(priced, F.col("price") * 1000 / F.col("area")).alias("price_per_m2"),
    ).agg(F.count(F.lit(1)).alias("n"))
    zoomed = counts.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in ZOOMS])))
    part = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), deepest - F.col("zoom"))).cast("int")
    tile = ["zoom", "x", "y"]
    tiled = zoomed.select("zoom", part("x0").alias("x"), part("y0").alias("y"), "price_per_m2", "n")
    medians = exact_quantiles(tiled, "price_per_m2", [0.5], tile, weight="n").select(*tile, F.col("value").alias("median_price_per_m2"))
    return tiled.groupBy(*tile).agg(F.sum("n").alias("listings")).join(medians, tile, "left")
