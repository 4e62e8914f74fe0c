"""Reference SQL for the table maintenance and inspection jobs (DuckDB)."""

_LISTING_COLUMNS = [
    "url_id", "title", "area", "price", "number_of_bedrooms", "number_of_toilets", "legal", "property_type",
    "property_type_id", "district_id", "district_name", "province", "is_available", "lat", "lon", "source", "url",
    "created_at", "updated_at",
]
_LISTING_TYPES = [
    "string", "string", "double", "double", "int", "int", "int", "string", "int", "int", "string", "string",
    "boolean", "double", "double", "string", "string", "timestamp_ntz", "timestamp_ntz",
]
_SUBSCRIPTION_COLUMNS = [
    "id", "user_name", "min_price", "max_price", "min_area", "max_area", "num_bedrooms", "num_toilets",
    "district_ids", "legal_status_id", "property_type_id", "user_id", "user_type", "created_at",
]
_SUBSCRIPTION_TYPES = [
    "bigint", "string", "double", "double", "double", "double", "int", "int", "string", "int", "int", "string",
    "string", "timestamp_ntz",
]


def _list(values):
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


COLUMN_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM listings"
    for c in _LISTING_COLUMNS
)

COLUMN_STATISTICS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM listings"""
    for c in ["area", "price", "number_of_bedrooms", "number_of_toilets", "legal", "lat", "lon"]
)

TABLE_PREVIEWS = f"""
SELECT 'listings' AS table_name, (SELECT count(*) FROM listings) AS row_count,
  {_list(_LISTING_COLUMNS)} AS column_names, {_list(_LISTING_TYPES)} AS column_types,
  (SELECT list(url_id ORDER BY url_id) FROM
     (SELECT url_id FROM listings WHERE url_id IS NOT NULL ORDER BY url_id LIMIT 5)) AS preview_keys
UNION ALL
SELECT 'subscriptions', (SELECT count(*) FROM subscriptions),
  {_list(_SUBSCRIPTION_COLUMNS)}, {_list(_SUBSCRIPTION_TYPES)},
  (SELECT list(CAST(id AS VARCHAR) ORDER BY id) FROM
     (SELECT id FROM subscriptions WHERE id IS NOT NULL ORDER BY id LIMIT 5))
"""

DISTRICT_SUMMARY = """
WITH per AS (
  SELECT district_id, count(*) AS listings, count(*) FILTER (WHERE is_available) AS available,
    avg(price) FILTER (WHERE is_available AND price > 0 AND area > 0) AS mean_price,
    quantile_cont(price * 1000 / area, 0.5) FILTER (WHERE is_available AND price > 0 AND area > 0)
      AS median_price_per_m2
  FROM listings GROUP BY district_id)
SELECT per.district_id, n.district_name, per.listings, per.available, per.available / per.listings AS available_share,
       per.mean_price, per.median_price_per_m2
FROM per LEFT JOIN district_names n ON n.district_id = per.district_id
"""

MODEL_RUN_CHOICES = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM model_runs)
SELECT name,
  first(run_id ORDER BY version DESC, started_at DESC, run_id DESC) AS latest_run_id,
  first(version ORDER BY version DESC, started_at DESC, run_id DESC) AS latest_version,
  first(run_id ORDER BY version DESC, started_at DESC, run_id DESC) FILTER (WHERE stage = 'Production')
    AS production_run_id,
  first(version ORDER BY version DESC, started_at DESC, run_id DESC) FILTER (WHERE stage = 'Production')
    AS production_version,
  first(model_path ORDER BY version DESC, started_at DESC, run_id DESC) FILTER (WHERE stage = 'Production')
    AS production_model_path,
  first(metrics['mae'] ORDER BY version DESC, started_at DESC, run_id DESC) FILTER (WHERE stage = 'Production')
    AS production_mae
FROM r GROUP BY name
"""

_STATUS = """
CASE
  WHEN error IS NOT NULL THEN 'error_' || error
  WHEN http_status = 404 THEN 'not_found'
  WHEN http_status IS NULL OR http_status <> 200 THEN 'error_' || coalesce(CAST(http_status AS VARCHAR), 'None')
  WHEN source = 'alpha' AND contains(coalesce(body, ''), '<span class="pr-expired__title">') THEN 'expired'
  WHEN source IN ('alpha', 'beta') AND (contains(lower(coalesce(body, '')), 'tin đã hết hạn')
       OR contains(lower(coalesce(body, '')), 'tin không tồn tại')) THEN 'expired'
  WHEN source = 'beta' AND contains(coalesce(body, ''), '<div class="NotFound_content_KtIbC">') THEN 'not_found'
  ELSE 'available' END
"""

CHECK_STATUSES = f"""
WITH c AS (SELECT seq, url_id, {_STATUS} AS status FROM availability_checks)
SELECT seq, url_id, status, status = 'available' AS is_available FROM c
"""

CHECKED_LISTINGS = f"""
WITH c AS (SELECT seq, url_id, {_STATUS} AS status FROM availability_checks),
latest AS (SELECT url_id, arg_max(status, seq) AS status FROM c GROUP BY url_id)
SELECT l.url_id, l.title, l.area, l.price, l.number_of_bedrooms, l.number_of_toilets, l.legal, l.property_type,
  l.property_type_id, l.district_id, l.district_name, l.province,
  CASE WHEN l.is_available AND t.status IS NOT NULL THEN t.status = 'available' ELSE l.is_available END
    AS is_available,
  l.lat, l.lon, l.source, l.url, l.created_at,
  CASE WHEN l.is_available AND t.status IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE l.updated_at END
    AS updated_at
FROM listings l LEFT JOIN latest t ON t.url_id = l.url_id
"""

CHECKED_ID_URLS = """
WITH ids AS (SELECT DISTINCT url_id FROM availability_checks),
cat0 AS (
  SELECT CASE source_id WHEN 1 THEN 'alpha' WHEN 3 THEN 'beta' END AS source,
         regexp_replace(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\.0$', '\\1') AS url_id, url, seq
  FROM crawl_ledger WHERE source_id IN (1, 3)),
catalog AS (SELECT source, url_id, arg_max(url, seq) AS url FROM cat0 GROUP BY source, url_id),
shaped AS (
  SELECT url_id, CASE WHEN regexp_matches(url_id, '^pr[0-9]+$') THEN 'alpha'
                      WHEN regexp_matches(url_id, '^[0-9]+$') THEN 'beta' END AS inferred_source FROM ids)
SELECT s.url_id, s.inferred_source, c.url FROM shaped s
LEFT JOIN catalog c ON c.source = s.inferred_source AND c.url_id = s.url_id
"""
