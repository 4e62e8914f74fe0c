"""Reference SQL for the deterministic pricing jobs (DuckDB)."""

_ROWS = """
rows AS (
  SELECT url_id,
    CASE WHEN area IS NULL OR isnan(area) THEN -1.0 ELSE area END AS area,
    coalesce(number_of_bedrooms, -1) AS number_of_bedrooms, coalesce(number_of_toilets, -1) AS number_of_toilets,
    coalesce(legal, -1) AS legal,
    CASE WHEN lat IS NULL OR isnan(lat) THEN -1.0 ELSE lat END AS lat,
    CASE WHEN lon IS NULL OR isnan(lon) THEN -1.0 ELSE lon END AS lon,
    coalesce(district_id, -1) AS district, coalesce(property_type_id, -1) AS property_type_id,
    CASE WHEN price IS NULL OR isnan(price) THEN -1.0 ELSE price END AS price
  FROM listings),
kept AS (SELECT * FROM rows WHERE price > 0 AND area > 0)
"""

TRAINING_ROWS = f"WITH {_ROWS} SELECT * FROM kept"

DISTRICT_BASELINE = f"""
WITH {_ROWS},
rates AS (SELECT district, sum(price) / sum(area) AS rate FROM kept GROUP BY district),
p AS (SELECT k.price AS y, k.area * r.rate AS p FROM kept k JOIN rates r ON r.district = k.district)
SELECT count(*) AS rows, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2, avg(abs(y - p) / y) AS mape
FROM p
"""

_CHECKED = """
names AS (SELECT list(district_name) AS l,
                 map_from_entries(list(struct_pack(k := district_name, v := district_id))) AS m FROM district_names),
checked AS (
  SELECT r.*, names.m[r.district] AS district_id, CASE
    WHEN area IS NULL OR number_of_bedrooms IS NULL OR number_of_toilets IS NULL OR legal IS NULL
         OR district IS NULL OR property_type IS NULL THEN 'missing_field'
    WHEN area <= 0 THEN 'non_positive_area'
    WHEN number_of_bedrooms < 0 OR number_of_toilets < 0 THEN 'negative_rooms'
    WHEN NOT coalesce(list_contains(names.l, district), false) THEN 'unknown_district'
    WHEN legal NOT IN ('Chưa có sổ', 'Hợp đồng', 'Sổ đỏ') THEN 'invalid_legal'
    WHEN property_type NOT IN ('Khác', 'Chung cư', 'Biệt thự', 'Nhà riêng', 'Đất') THEN 'invalid_property_type'
  END AS error
  FROM price_requests r, names)
"""

PRICE_REQUEST_ERRORS = f"WITH {_CHECKED} SELECT request_id, error FROM checked"

PRICE_REQUEST_FEATURES = f"""
WITH {_CHECKED}
SELECT c.request_id, c.area, c.number_of_bedrooms, c.number_of_toilets,
  CASE c.legal WHEN 'Chưa có sổ' THEN 0 WHEN 'Hợp đồng' THEN 1 WHEN 'Sổ đỏ' THEN 2 END AS legal,
  p.lat, p.lon, c.district_id AS district,
  CASE c.property_type WHEN 'Khác' THEN 0 WHEN 'Chung cư' THEN 1 WHEN 'Biệt thự' THEN 2 WHEN 'Nhà riêng' THEN 3
       WHEN 'Đất' THEN 4 END AS property_type_id
FROM checked c
LEFT JOIN district_points p ON p.district_name =
  CASE WHEN c.district IN ('Bắc Từ Liêm', 'Nam Từ Liêm') THEN 'Từ Liêm' ELSE c.district END
WHERE c.error IS NULL
"""

FEATURE_DRIFT = f"""
WITH {_ROWS},
r AS (SELECT k.*, CASE WHEN created_at >= '2025-10-01' THEN date_trunc('month', created_at)::date END AS month
      FROM kept k JOIN listings l USING (url_id) WHERE l.created_at IS NOT NULL),
v AS (UNPIVOT (SELECT month, area, lat, lon, price, number_of_bedrooms::double AS number_of_bedrooms,
                 number_of_toilets::double AS number_of_toilets, legal::double AS legal, district::double AS district,
                 property_type_id::double AS property_type_id FROM r)
      ON COLUMNS(* EXCLUDE (month)) INTO NAME feature VALUE value),
steps AS (SELECT feature, value, cume_dist() OVER (PARTITION BY feature ORDER BY value) AS share,
            count(*) OVER (PARTITION BY feature) AS n FROM v WHERE month IS NULL AND feature IN ('area', 'lat', 'lon', 'price')),
ends AS (SELECT feature, k, min(value) AS edge FROM steps, range(1, 10) t(k) WHERE round(share * n) * 10 >= k * n GROUP BY feature, k),
b AS (SELECT month, feature, CASE WHEN feature IN ('area', 'lat', 'lon', 'price')
        THEN (SELECT count(*) FROM ends e WHERE e.feature = v.feature AND e.edge < v.value) ELSE value END AS bin FROM v),
months AS (SELECT feature, month, count(*) AS listings FROM b WHERE month IS NOT NULL GROUP BY ALL),
past AS (SELECT feature, count(*) AS rows FROM b WHERE month IS NULL GROUP BY ALL),
bins AS (SELECT DISTINCT m.feature, m.month, m.listings, bin FROM months m JOIN b ON b.feature = m.feature
         AND (b.month IS NULL OR b.month = m.month)),
shares AS (SELECT bins.*,
    greatest(0.0001, (SELECT count(*) FROM b WHERE b.feature = bins.feature AND b.bin = bins.bin AND b.month IS NULL) / past.rows) AS p,
    greatest(0.0001, (SELECT count(*) FROM b WHERE b.feature = bins.feature AND b.bin = bins.bin AND b.month = bins.month) / listings) AS q
  FROM bins JOIN past USING (feature))
SELECT month, feature, listings, sum((q - p) * ln(q / p)) AS drift FROM shares GROUP BY month, feature, listings
"""
