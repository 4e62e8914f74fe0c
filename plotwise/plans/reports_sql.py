"""Reference SQL for the report jobs (DuckDB over the same tables)."""

from plotwise.plans.ingest_sql import LEDGER_ID

REPORT_BASE = """
SELECT url_id, title, area, price, legal, lat, lon,
  CASE WHEN district_name IN ('Bắc Từ Liêm', 'Nam Từ Liêm') THEN 'Từ Liêm' ELSE district_name END AS district_name,
  property_type, property_type_id
FROM listings
WHERE area IS NOT NULL AND price IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND district_name IS NOT NULL AND property_type IS NOT NULL AND property_type_id IS NOT NULL
"""

CATEGORY_SHARES = f"""
WITH base AS ({REPORT_BASE}),
pairs AS (
  SELECT 'property_type' AS dimension, property_type AS value FROM base
  UNION ALL SELECT 'district', district_name FROM base
  UNION ALL SELECT 'legal', CASE legal WHEN 0 THEN 'Chưa có sổ' WHEN 1 THEN 'Hợp đồng mua bán'
                                   WHEN 2 THEN 'Sổ đỏ/Sổ hồng' ELSE 'Không xác định' END FROM base),
c AS (SELECT dimension, value, count(*) AS count FROM pairs GROUP BY dimension, value)
SELECT dimension, value, count, count / sum(count) OVER (PARTITION BY dimension) AS share,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY count DESC, value ASC) AS INTEGER) AS position
FROM c
"""

HISTOGRAM_BINS = f"""
WITH base AS ({REPORT_BASE}),
vals AS (
  SELECT 'price' AS measure, price AS v FROM base
  UNION ALL SELECT 'area', area FROM base
  UNION ALL SELECT 'price_per_area', CASE WHEN area = 0 THEN NULL ELSE price * 1000 / area END FROM base),
v2 AS (SELECT * FROM vals WHERE v IS NOT NULL),
st AS (SELECT measure, min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 50 AS w
       FROM v2 GROUP BY measure),
g AS (SELECT v2.measure, v2.v, st.lo, st.hi, st.w, CAST(floor((v2.v - st.lo) / st.w) AS INTEGER) AS guess
      FROM v2 JOIN st USING (measure)),
b AS (
  SELECT measure, CASE WHEN hi = lo THEN 0 ELSE least(greatest(
      CASE WHEN v < lo + guess * w THEN guess - 1 WHEN v >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END,
      0), 49) END AS bin
  FROM g),
counts AS (SELECT measure, bin, count(*) AS count FROM b GROUP BY measure, bin),
frame AS (SELECT st.measure, CAST(r.i AS INTEGER) AS bin, st.lo, st.w, st.n FROM st, range(50) r(i)
          WHERE st.hi <> st.lo OR r.i = 0)
SELECT f.measure, f.bin, f.lo + f.bin * f.w AS lower, f.lo + (f.bin + 1) * f.w AS upper,
       coalesce(c.count, 0) AS count, coalesce(c.count, 0) / f.n AS share
FROM frame f LEFT JOIN counts c ON c.measure = f.measure AND c.bin = f.bin
"""

DISTRICT_AVERAGE_PRICES = f"""
WITH base AS ({REPORT_BASE})
SELECT district_name, avg(price) AS avg_price, count(*) AS listings FROM base
WHERE district_name IN (SELECT district_name FROM district_points)
GROUP BY district_name
"""

PRICE_PER_AREA_CELLS = f"""
WITH base AS ({REPORT_BASE})
SELECT district_name,
""" + ",\n".join(
    f"  round_even(coalesce(avg(CASE WHEN property_type_id = {t} THEN price * 1000 / area END), 0), 2) AS type_{t}"
    for t in range(5)
) + """
FROM base WHERE area <> 0 GROUP BY district_name
"""

MAP_POINTS = f"""
WITH base AS ({REPORT_BASE})
SELECT url_id, property_type, area, price, lat, lon, title, district_name FROM base
"""

BOUNDARY_FEATURES = """
WITH u AS (SELECT shape_file, features, unnest(range(len(features))) AS i FROM district_shapes)
SELECT shape_file, CAST(i AS INTEGER) AS position,
  features[i + 1].properties.Ten_Tinh AS province,
  features[i + 1].properties.Ten_Huyen AS district_ascii,
  features[i + 1].geometry.type AS geometry_type,
  features[i + 1].geometry.coordinates AS coordinates
FROM u
"""

_SELECTED = f"""
f AS ({BOUNDARY_FEATURES}),
t AS (
  SELECT *, CASE WHEN district_ascii IS NULL THEN NULL ELSE array_to_string(
      list_transform(string_split(lower(district_ascii), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS title_name
  FROM f WHERE province = 'Ha Noi'),
sel AS (SELECT t.*, p.district_name FROM t LEFT JOIN district_points p ON p.ascii_name = t.title_name)
"""

SELECTED_BOUNDARIES = f"""
WITH {_SELECTED}
SELECT shape_file, position, title_name, district_name, geometry_type FROM sel
"""

_CENTROIDS = """
rings AS (
  SELECT shape_file, position, district_name,
    CASE geometry_type
      WHEN 'Polygon' THEN from_json(coordinates, '[[["DOUBLE"]]]')[1]
      WHEN 'MultiPolygon' THEN from_json(coordinates, '[[[["DOUBLE"]]]]')[1][1] END AS ring
  FROM sel),
centroids AS (
  SELECT shape_file, position, district_name,
         list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS label_lon,
         list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS label_lat
  FROM rings WHERE ring IS NOT NULL AND len(ring) > 0)
"""

BOUNDARY_LABEL_POINTS = f"WITH {_SELECTED}, {_CENTROIDS} SELECT * FROM centroids"

DISTRICT_MAP = f"""
WITH {_SELECTED}, {_CENTROIDS}, avgp AS ({DISTRICT_AVERAGE_PRICES})
SELECT s.shape_file, s.position, s.district_name, s.geometry_type, a.avg_price, a.listings, c.label_lon, c.label_lat
FROM sel s LEFT JOIN avgp a ON a.district_name = s.district_name
LEFT JOIN centroids c ON c.shape_file = s.shape_file AND c.position = s.position
"""

DISTRICT_PRICE_TREND = f"""
WITH posted AS (
  SELECT CASE source_id WHEN 1 THEN 'alpha' WHEN 3 THEN 'beta' END AS source, {LEDGER_ID} AS url_id,
         arg_max(posted_date, seq) AS posted_date
  FROM crawl_ledger WHERE posted_date IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN district_name IN ('Bắc Từ Liêm', 'Nam Từ Liêm') THEN 'Từ Liêm' ELSE district_name END AS district_name,
  date_trunc('month', posted_date)::date AS month, count(*) AS listings,
  quantile_cont(price * 1000 / area, 0.5) AS median_price_per_m2
FROM listings JOIN posted USING (source, url_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND district_name IS NOT NULL AND property_type IS NOT NULL
  AND property_type_id IS NOT NULL AND price > 0 AND area > 0 AND isfinite(price) AND isfinite(area)
GROUP BY 1, 2
"""

LISTING_DISTRICTS = f"""
WITH {_SELECTED},
polygons AS (SELECT shape_file, position, district_name, unnest(p) AS rings, generate_subscripts(p, 1) AS polygon FROM (
  SELECT *, from_json(CASE geometry_type WHEN 'Polygon' THEN '[' || coordinates || ']' WHEN 'MultiPolygon' THEN coordinates END,
                      '[[[["DOUBLE"]]]]') AS p
  FROM sel WHERE district_name IS NOT NULL)),
rings AS (SELECT * EXCLUDE (rings), unnest(rings) AS points, generate_subscripts(rings, 1) AS ring FROM polygons),
ends AS (SELECT *, unnest(range(1, len(points) + 1)) AS i FROM rings),
edges AS (SELECT shape_file, position, district_name, polygon, ring, points[i][1] AS x1, points[i][2] AS y1,
            points[i % len(points) + 1][1] - points[i][1] AS dx, points[i % len(points) + 1][2] - points[i][2] AS dy FROM ends),
spots AS (SELECT url_id, lon AS x, lat AS y FROM listings WHERE lat <> -1 AND lon <> -1 AND NOT isnan(lat) AND NOT isnan(lon)),
near AS (SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0
           ELSE greatest(0, least(1, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) END AS t FROM spots, edges),
inside AS (
  SELECT url_id, shape_file, position, district_name, polygon, ring,
    count(*) FILTER ((y1 > y) <> (y1 + dy > y) AND x < x1 + dx * (y - y1) / dy) % 2 = 1
    OR bool_or(sqrt((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2) <= 1e-9) AS held
  FROM near GROUP BY ALL),
located AS (
  SELECT url_id, arg_min(district_name, (shape_file, position)) AS located_district FROM (
    SELECT url_id, shape_file, position, district_name FROM inside GROUP BY url_id, shape_file, position, district_name, polygon
    HAVING bool_or(held AND ring = 1) AND NOT bool_or(held AND ring > 1)) GROUP BY url_id),
stated AS (SELECT url_id, lat, lon, CASE WHEN n.district_name IN ('Bắc Từ Liêm', 'Nam Từ Liêm') THEN 'Từ Liêm' ELSE n.district_name END
             AS stated_district FROM listings l LEFT JOIN district_names n USING (district_id))
SELECT url_id, stated_district, located_district, CASE
    WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR lat = -1 OR lon = -1 THEN 'no_point'
    WHEN located_district IS NULL THEN 'outside' WHEN stated_district IS NULL THEN 'unstated'
    WHEN stated_district = located_district THEN 'match' ELSE 'mismatch' END AS verdict
FROM stated LEFT JOIN located USING (url_id)
"""

MAP_TILES = f"""
WITH p AS ({MAP_POINTS}),
z AS (SELECT unnest(range(8, 17)) AS zoom),
t AS (
  SELECT zoom::int AS zoom, floor((lon + 180) / 360 * 2 ** zoom)::int AS x,
    floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** zoom)::int AS y,
    CASE WHEN price > 0 AND area > 0 AND isfinite(price) AND isfinite(area) THEN price * 1000 / area END AS per_m2
  FROM p, z WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180 AND lat <> -1 AND lon <> -1)
SELECT zoom, x, y, count(*) AS listings, quantile_cont(per_m2, 0.5) AS median_price_per_m2 FROM t GROUP BY zoom, x, y
"""
