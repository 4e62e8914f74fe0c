"""The market jobs' results as plain SQL, compared with them in the tests."""

from plotwise.plans.ingest_sql import LEDGER_ID
from plotwise.plans.matching_sql import _VECTORS
from plotwise.plans.tables_sql import _STATUS

DUPLICATE_GROUPS = """
WITH RECURSIVE every AS (
  SELECT * FROM listings UNION ALL BY NAME
  SELECT * FROM bulk_listings b WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.url_id = b.url_id)),
e AS MATERIALIZED (SELECT * FROM every WHERE source IN ('alpha', 'beta') AND district_id <> -1 AND price > 0 AND area > 0
  AND isfinite(price) AND isfinite(area) AND isfinite(lat) AND isfinite(lon) AND lat <> -1 AND lon <> -1),
pairs AS MATERIALIZED (SELECT a.url_id AS x, b.url_id AS y FROM e a JOIN e b ON a.district_id = b.district_id
  AND a.source = 'alpha' AND b.source = 'beta'
  AND abs(a.lat - b.lat) <= 0.0003 + 1e-9 AND abs(a.lon - b.lon) <= 0.0003 + 1e-9
  AND abs(a.area - b.area) <= 0.02 * greatest(a.area, b.area) + 1e-9
  AND abs(a.price - b.price) <= 0.05 * greatest(a.price, b.price) + 1e-9),
links AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
reach AS (SELECT x, x AS y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x)
SELECT x AS url_id, any_value(e.source) AS source, min(y) AS group_id, count(*) AS listings
FROM reach JOIN e ON e.url_id = x GROUP BY x
"""

TIME_ON_MARKET = f"""
WITH posted AS (
  SELECT CASE source_id WHEN 1 THEN 'alpha' WHEN 3 THEN 'beta' END AS source, {LEDGER_ID} AS url_id,
         arg_max(posted_date, seq) AS posted_date
  FROM crawl_ledger WHERE posted_date IS NOT NULL GROUP BY ALL),
c AS (SELECT source, url_id, {_STATUS} AS status, checked_at::date AS day FROM availability_checks),
spans AS (
  SELECT l.district_id, min(day) FILTER (status <> 'available') AS ending, max(day) AS seen, any_value(posted_date) AS posted_date
  FROM listings l JOIN posted USING (source, url_id) JOIN c USING (source, url_id)
  WHERE status IN ('available', 'expired', 'not_found') AND day >= posted_date AND l.district_id IS NOT NULL
  GROUP BY l.url_id, l.district_id),
s AS (SELECT district_id, date_diff('day', posted_date, coalesce(ending, seen)) AS days, ending IS NOT NULL AS ended FROM spans),
r AS (SELECT district_id, days, count(*) FILTER (ended) AS ended,
             (SELECT count(*) FROM s t WHERE t.district_id = s.district_id AND t.days >= s.days) AS at_risk
      FROM s GROUP BY district_id, days HAVING count(*) FILTER (ended) > 0)
SELECT district_id, days::int AS days, at_risk, ended,
       (SELECT product(1 - q.ended / q.at_risk) FROM r q WHERE q.district_id = r.district_id AND q.days <= r.days) AS share_left
FROM r
"""

ASKING_PRICE_RATINGS = """
WITH p AS (SELECT url_id, district_id, property_type_id, price * 1000 / area AS price_per_m2 FROM listings
  WHERE is_available AND district_id <> -1 AND property_type_id IS NOT NULL AND price > 0 AND area > 0
    AND isfinite(price) AND isfinite(area))
SELECT *, price_per_m2 / peer_median AS ratio,
  rank() OVER (PARTITION BY district_id, property_type_id ORDER BY round(price_per_m2, 9)) - 1 AS cheaper
FROM (SELECT *, count(*) OVER w AS peers, median(price_per_m2) OVER w AS peer_median FROM p
      WINDOW w AS (PARTITION BY district_id, property_type_id))
"""

UNMET_DEMAND = f"""
WITH {_VECTORS},
w AS (SELECT DISTINCT v.request_id, v.district_id, v.property_type_id, v.legal, v.number_of_bedrooms AS beds,
        v.number_of_toilets AS toilets, r.price_range AS p, r.area_range AS a
      FROM vectors v JOIN criteria_requests r USING (request_id)),
judged AS (SELECT w.*, EXISTS (SELECT 1 FROM listings l WHERE l.is_available AND l.district_id = w.district_id
    AND l.property_type_id = w.property_type_id AND l.legal = w.legal
    AND l.price BETWEEN p.min_price AND p.max_price AND l.area BETWEEN a.min_area AND a.max_area
    AND NOT isnan(l.price) AND NOT isnan(l.area) AND NOT isnan(p.max_price) AND NOT isnan(a.max_area)
    AND (w.property_type_id = 4 OR (l.number_of_bedrooms >= w.beds AND l.number_of_toilets >= w.toilets))) AS met
  FROM w)
SELECT district_id, property_type_id, count(*) AS wishes, count(*) FILTER (NOT met) AS unmet,
  (SELECT count(*) FROM listings l WHERE l.is_available AND l.district_id = judged.district_id
     AND l.property_type_id = judged.property_type_id) AS on_offer
FROM judged GROUP BY district_id, property_type_id
"""
