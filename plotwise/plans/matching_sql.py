"""Reference SQL for the buyer-facing jobs (DuckDB over the same tables)."""

from plotwise.plans.ingest_sql import _legal

_FEATURES = ["price", "area", "number_of_bedrooms", "number_of_toilets", "legal", "district_id", "property_type_id"]
_Z = ["z_price", "z_area", "z_bedrooms", "z_toilets", "z_legal", "z_district", "z_type"]
_TYPE_CODE = (
    "CASE property_type WHEN 'Chung cư' THEN 1 WHEN 'Biệt thự' THEN 2 WHEN 'Nhà riêng' THEN 3 "
    "WHEN 'Đất' THEN 4 END"
)

_CHECKED = f"""
names AS (SELECT list(district_name) AS l,
                 map_from_entries(list(struct_pack(k := district_name, v := district_id))) AS m FROM district_names),
checked AS (
  SELECT r.*, names.m, CASE
    WHEN price_range IS NULL OR area_range IS NULL OR num_bedrooms IS NULL OR num_toilets IS NULL OR districts IS NULL
         OR legal_status IS NULL OR property_type IS NULL
         OR (mode = 'subscribe' AND (user_name IS NULL OR user_id IS NULL OR user_type IS NULL)) THEN 'missing_field'
    WHEN price_range.min_price > price_range.max_price THEN 'min_price_above_max'
    WHEN area_range.min_area > area_range.max_area THEN 'min_area_above_max'
    WHEN num_bedrooms < 0 OR num_toilets < 0 THEN 'negative_rooms'
    WHEN mode = 'search' AND {_legal('legal_status')} = -1 THEN 'invalid_legal_status'
    WHEN mode = 'search' AND property_type NOT IN ('Chung cư', 'Biệt thự', 'Nhà riêng', 'Đất') THEN 'invalid_property_type'
    WHEN mode = 'search' AND len(districts) = 0 THEN 'no_districts'
    WHEN mode = 'search' AND len(list_filter(districts, lambda x: NOT coalesce(list_contains(names.l, x), false))) > 0
      THEN 'unknown_district'
    WHEN mode = 'subscribe' AND user_type NOT IN ('email', 'telegram') THEN 'invalid_user_type'
    WHEN mode = 'subscribe' AND len(districts) = 0 THEN 'no_districts'
    WHEN mode = 'subscribe' AND len(list_filter(districts, lambda x: NOT coalesce(list_contains(names.l, x), false))) > 0
      THEN 'unknown_district'
    WHEN mode = 'subscribe' AND {_legal('legal_status')} = -1 THEN 'invalid_legal_status'
    WHEN mode = 'subscribe' AND property_type NOT IN ('Chung cư', 'Biệt thự', 'Nhà riêng', 'Đất')
      THEN 'invalid_property_type'
  END AS error
  FROM criteria_requests r, names)
"""

REQUEST_ERRORS = f"WITH {_CHECKED} SELECT request_id, mode, error FROM checked"

REQUEST_DISTRICT_IDS = """
WITH names AS (SELECT list(district_name) AS l,
                      map_from_entries(list(struct_pack(k := district_name, v := district_id))) AS m FROM district_names),
r AS (
  SELECT request_id,
    list_filter(list_transform(districts, lambda x: names.m[x]), lambda i: i IS NOT NULL) AS district_ids,
    list_filter(districts, lambda x: NOT coalesce(list_contains(names.l, x), false)) AS unknown
  FROM criteria_requests, names WHERE districts IS NOT NULL)
SELECT request_id, district_ids, unknown, len(unknown) = 0 AS resolved FROM r
"""

_VECTORS = f"""
{_CHECKED},
exploded AS (
  SELECT c.*, unnest(districts) AS dname, generate_subscripts(districts, 1) AS pos FROM checked c
  WHERE error IS NULL),
vectors AS (
  SELECT request_id, mode, CAST(pos - 1 AS INTEGER) AS position, m[dname] AS district_id,
    (price_range.min_price + price_range.max_price) / 2 AS price,
    (area_range.min_area + area_range.max_area) / 2 AS area,
    num_bedrooms AS number_of_bedrooms, num_toilets AS number_of_toilets,
    {_legal('legal_status')} AS legal, {_TYPE_CODE} AS property_type_id
  FROM exploded)
"""

REQUEST_VECTORS = f"""
WITH {_VECTORS}
SELECT request_id, position, district_id, price, area, number_of_bedrooms, number_of_toilets, legal, property_type_id
FROM vectors
"""

_CANDIDATES = (
    "cands AS (SELECT url_id, " + ", ".join(_FEATURES) + " FROM listings WHERE is_available AND "
    + " AND ".join(f"{f} IS NOT NULL" for f in _FEATURES) + ")"
)

_STATS_COLS = ", ".join(
    f"avg({f}) AS {f}__m, stddev_pop({f}) AS {f}__s, min({f}) = max({f}) AS {f}__c" for f in _FEATURES
)


def _zcols(prefix: str = "") -> str:
    return ", ".join(
        f"({prefix}{f} - {f}__m) / CASE WHEN {f}__c OR {f}__s = 0 THEN 1 ELSE {f}__s END AS {z}"
        for f, z in zip(_FEATURES, _Z)
    )


def _norm(alias: str) -> str:
    return "sqrt(" + " + ".join(f"{alias}.{z} * {alias}.{z}" for z in _Z) + ")"


def _cosine(a: str, b: str) -> str:
    dot = " + ".join(f"{a}.{z} * {b}.{z}" for z in _Z)
    return f"CASE WHEN {_norm(a)} = 0 OR {_norm(b)} = 0 THEN 0.0 ELSE ({dot}) / ({_norm(a)} * {_norm(b)}) END"


STANDARDIZED_FEATURES = f"""
WITH {_CANDIDATES}, st AS (SELECT {_STATS_COLS} FROM cands)
SELECT url_id, district_id, {_zcols()} FROM cands, st
"""

SEARCH_TOP3 = f"""
WITH {_VECTORS}, {_CANDIDATES},
st AS (SELECT {_STATS_COLS} FROM cands),
q AS (SELECT DISTINCT ON (request_id, district_id) * FROM vectors WHERE mode = 'search'),
lz AS (SELECT url_id, district_id AS d, {_zcols()} FROM cands, st),
qz AS (SELECT request_id, district_id AS d, {_zcols()} FROM q, st),
pairs AS (SELECT qz.request_id, qz.d AS district_id, lz.url_id, {_cosine('lz', 'qz')} AS similarity
          FROM qz JOIN lz ON lz.d = qz.d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id, district_id
                                        ORDER BY round(similarity, 9) DESC, url_id) AS rank FROM pairs)
SELECT request_id, district_id, CAST(rank AS INTEGER) AS rank, url_id, similarity FROM ranked WHERE rank <= 3
"""

NEW_SUBSCRIPTIONS = f"""
WITH {_CHECKED},
fresh AS (SELECT *, row_number() OVER (ORDER BY seq, request_id) AS rn FROM checked
          WHERE mode = 'subscribe' AND error IS NULL)
SELECT * FROM subscriptions
UNION ALL
SELECT (SELECT max(id) FROM subscriptions) + rn, user_name, price_range.min_price, price_range.max_price,
  area_range.min_area, area_range.max_area, num_bedrooms, num_toilets,
  array_to_string(list_transform(districts, lambda x: CAST(m[x] AS VARCHAR)), ','),
  {_legal('legal_status')}, {_TYPE_CODE}, user_id, user_type, TIMESTAMP '2026-01-01 00:00:00'
FROM fresh
"""

_UNPACKED = """
known AS (SELECT list(district_id) AS ids FROM district_names),
unpacked AS (
  SELECT id, list_filter(list_transform(string_split(district_ids, ','),
                   lambda p: TRY_CAST(regexp_replace(p, '^\\s+|\\s+$', '', 'g') AS INTEGER)),
                   lambda x: x IS NOT NULL) AS lst
  FROM subscriptions)
"""

SUBSCRIPTION_DISTRICT_LISTS = f"""
WITH {_UNPACKED}
SELECT id, lst AS district_id_list, list_filter(lst, lambda x: NOT list_contains(known.ids, x)) AS unknown_ids
FROM unpacked, known
"""

_MATCHES = f"""
{_UNPACKED}, {_CANDIDATES},
st AS (SELECT district_id AS d, {_STATS_COLS} FROM cands GROUP BY district_id),
sd AS (SELECT DISTINCT id, unnest(lst) AS district_id FROM unpacked),
sv AS (
  SELECT sd.id AS subscription_id, (s.min_price + s.max_price) / 2 AS price, (s.min_area + s.max_area) / 2 AS area,
         s.num_bedrooms AS number_of_bedrooms, s.num_toilets AS number_of_toilets, s.legal_status_id AS legal,
         sd.district_id, s.property_type_id
  FROM sd JOIN subscriptions s ON s.id = sd.id),
lz AS (SELECT url_id, district_id AS dd, legal AS listing_legal, {_zcols('c.')} FROM cands c JOIN st ON st.d = c.district_id),
qz AS (SELECT subscription_id, district_id AS dd, {_zcols('v.')} FROM sv v JOIN st ON st.d = v.district_id),
pairs AS (SELECT qz.subscription_id, qz.dd AS district_id, lz.url_id, lz.listing_legal,
                 {_cosine('lz', 'qz')} AS similarity FROM qz JOIN lz ON lz.dd = qz.dd),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id, district_id
                                        ORDER BY round(similarity, 9) DESC, url_id) AS rank FROM pairs),
matches AS (
  SELECT r.subscription_id, r.district_id, CAST(r.rank AS INTEGER) AS rank, r.url_id, r.similarity,
    coalesce(n.district_name, 'District ' || CAST(r.district_id AS VARCHAR)) AS district_name,
    CASE r.listing_legal WHEN 0 THEN 'Chưa có sổ' WHEN 1 THEN 'Hợp đồng mua bán' WHEN 2 THEN 'Đã có sổ'
         ELSE 'Không xác định' END AS legal_label
  FROM ranked r LEFT JOIN district_names n ON n.district_id = r.district_id
  WHERE r.rank <= 3)
"""

SUBSCRIPTION_TOP3 = f"WITH {_MATCHES} SELECT * FROM matches"

ROUTED_RECIPIENTS = f"""
WITH {_MATCHES},
per AS (SELECT subscription_id, count(*) AS matches FROM matches GROUP BY subscription_id),
j AS (SELECT s.user_type, s.user_id, per.subscription_id, per.matches FROM per
      JOIN subscriptions s ON s.id = per.subscription_id WHERE s.user_type IN ('email', 'telegram'))
SELECT user_type, user_id, max(subscription_id) AS subscription_id, arg_max(matches, subscription_id) AS matches
FROM j GROUP BY user_type, user_id
"""

SEARCH_OUTCOMES = f"""
WITH errors AS ({REQUEST_ERRORS}), top AS ({SEARCH_TOP3}),
names AS (SELECT district_name AS asked, min(district_id) AS district_id FROM district_names GROUP BY 1),
asked AS (SELECT r.request_id, n.district_id, min(place) AS place
  FROM (SELECT request_id, unnest(districts) AS asked, generate_subscripts(districts, 1) AS place FROM criteria_requests) r
  JOIN names n USING (asked) GROUP BY ALL),
found AS (SELECT request_id, list(url_id ORDER BY place, rank) AS url_ids FROM top JOIN asked USING (request_id, district_id) GROUP BY 1)
SELECT request_id, CASE WHEN error IS NOT NULL THEN 'rejected' WHEN url_ids IS NULL THEN 'nothing_found' ELSE 'found' END AS outcome,
  error, CASE WHEN error IS NULL THEN coalesce(url_ids, []) ELSE [] END AS url_ids
FROM errors LEFT JOIN found USING (request_id) WHERE mode = 'search'
"""

MATCH_HISTORY = f"""
WITH routed AS ({ROUTED_RECIPIENTS}), matched AS ({SUBSCRIPTION_TOP3}),
digests AS (SELECT DISTINCT ON (send_id) * FROM digest_sends WHERE status = 'sent'),
sent AS (SELECT user_type, user_id, url_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS digests
  FROM (SELECT user_type, user_id, sent_at, unnest(list_distinct(url_ids)) AS url_id FROM digests)
  WHERE url_id IS NOT NULL GROUP BY ALL),
today AS (SELECT DISTINCT user_type, user_id, url_id FROM routed JOIN matched USING (subscription_id))
SELECT *, false AS is_new FROM sent
UNION ALL
SELECT user_type, user_id, url_id, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01', 1, true FROM today t
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.user_type = t.user_type AND s.user_id = t.user_id AND s.url_id = t.url_id)
"""
