"""Reference SQL for the ingest jobs, written for DuckDB over the same tables
(registered as views under their table names). The tests run each statement
and compare its rows with the Spark job's; the statements restate the rules
independently, without sharing code with the Spark implementation."""

from __future__ import annotations


def _ws_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _number(x: str) -> str:
    """The Vietnamese number rule on text expression `x`."""
    s = f"regexp_replace(coalesce({x}, ''), '[^0-9.,]', '', 'g')"
    return (
        f"coalesce(try_cast(CASE WHEN contains({s}, ',') THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN regexp_matches({s}, '^[0-9]*\\.[0-9]{{3}}$|\\..*\\.') THEN replace({s}, '.', '') "
        f"ELSE {s} END AS DOUBLE), 0.0)"
    )


def _price(text: str, area: str) -> str:
    low = f"lower({text})"
    return (
        f"CASE WHEN {text} IS NULL OR {_ws_trim(text)} = '' THEN 0.0 "
        f"WHEN contains({low}, '/m2') OR contains({low}, '/m²') THEN "
        f"CASE WHEN {area} > 0 THEN {_number(f'split_part({low}, chr(47), 1)')} * {area} / 1000 ELSE 0.0 END "
        f"WHEN contains({low}, 'tỷ') THEN {_number(low)} "
        f"WHEN contains({low}, 'triệu') THEN {_number(low)} / 1000 "
        f"ELSE {_number(low)} END"
    )


def _rooms(x: str) -> str:
    r = _ws_trim(f"replace({x}, ' phòng', '')")
    return f"CASE WHEN regexp_matches({r}, '^[0-9]+(\\.[0-9]+)?$') THEN CAST(split_part({r}, '.', 1) AS INTEGER) ELSE 0 END"


def _any(x: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"


def _legal(x: str) -> str:
    pending = ["chưa", "Chưa", "đang", "Đang", "chờ", "Chờ", "làm sổ"]
    contract = ["Hợp đồng", "hợp đồng", "HĐMB", "HDMB"]
    titled = [
        "sổ đỏ", "Sổ đỏ", "SỔ ĐỎ", "Có sổ", "Sổ hồng", "sổ hồng", "SỔ HỒNG", "Đã có", "đã có", "sẵn sổ",
        "Sẵn sổ", "sổ đẹp", "Sổ đẹp", "đầy đủ", "Đầy đủ", "rõ ràng", "Rõ ràng", "chính chủ", "Chính chủ",
        "sẵn sàng", "Sẵn sàng",
    ]
    v = f"coalesce({x}, '')"
    return f"CASE WHEN {_any(v, pending)} THEN 0 WHEN {_any(v, contract)} THEN 1 WHEN {_any(v, titled)} THEN 2 ELSE -1 END"


def _direction(x: str) -> str:
    v = f"coalesce({x}, '')"
    return " || ".join(f"(CASE WHEN contains({v}, '{w}') THEN '1' ELSE '0' END)" for w in ["Bắc", "Đông", "Nam", "Tây"])


def _type_id(title: str) -> str:
    t = f"coalesce(lower({title}), '')"
    return (
        f"CASE WHEN {_any(t, ['chung cư', 'căn hộ'])} THEN 1 WHEN {_any(t, ['biệt thự', 'liền kề'])} THEN 2 "
        f"WHEN contains({t}, 'nhà') THEN 3 WHEN contains({t}, 'đất') THEN 4 ELSE 0 END"
    )


def _type_label(type_id: str) -> str:
    return (
        f"CASE {type_id} WHEN 1 THEN 'Chung cư' WHEN 2 THEN 'Biệt thự' WHEN 3 THEN 'Nhà riêng' "
        f"WHEN 4 THEN 'Đất' ELSE 'Khác' END"
    )


def _double(x: str) -> str:
    v = f"try_cast({_ws_trim(x)} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


PARSED_AREAS = f"""
SELECT seq, url_id, {_number('area')} AS area, {_number('width')} AS width FROM raw_listings
"""

PARSED_PRICES = f"""
SELECT seq, url_id, price AS price_text, {_price('price', _number('area'))} AS price FROM raw_listings
"""

PARSED_ROOM_COUNTS = f"""
SELECT seq, url_id, {_rooms('number_of_bedrooms')} AS number_of_bedrooms,
       {_rooms('number_of_toilets')} AS number_of_toilets
FROM raw_listings
"""

LEGAL_CODES = f"SELECT seq, url_id, legal AS legal_text, {_legal('legal')} AS legal FROM raw_listings"

DIRECTION_MASKS = f"SELECT seq, url_id, direction, {_direction('direction')} AS direction_mask FROM raw_listings"

PROPERTY_TYPES = f"""
SELECT seq, url_id, {_type_label(_type_id('title'))} AS property_type, {_type_id('title')} AS property_type_id
FROM raw_listings
"""

ADDRESS_PARTS = f"""
SELECT seq, url_id,
  CASE WHEN regexp_matches(address, 'Quận|Huyện|Thị xã')
       THEN {_ws_trim("regexp_extract(address, '(Quận|Huyện|Thị xã)\\s*([^,]*)', 2)")} END AS district,
  CASE WHEN contains(address, ',') THEN {_ws_trim("regexp_extract(address, '[^,]*$')")} END AS province
FROM raw_listings WHERE source = 'beta'
"""

LEDGER_ID = "regexp_replace(" + _ws_trim("id") + ", '^([0-9]+)\\.0$', '\\1')"

LEDGER_URL_IDS = f"""
WITH d AS (
  SELECT seq, id,
    CASE WHEN source_id = 1 THEN nullif(regexp_extract(url, '(pr[0-9]+)', 1), '')
         WHEN source_id = 3 THEN nullif(regexp_extract(url, '/([0-9]+)\\.htm', 1), '') END AS id_from_url
  FROM crawl_ledger)
SELECT seq, id_from_url, coalesce(id_from_url = {LEDGER_ID}, false) AS matches FROM d
"""

NORMALIZED_ROWS = f"""
WITH a AS (SELECT *, {_number('area')} AS area_n FROM raw_listings)
SELECT seq, source, url_id, title, area_n AS area, {_number('width')} AS width,
  {_price('price', 'area_n')} AS price,
  {_rooms('number_of_bedrooms')} AS number_of_bedrooms, {_rooms('number_of_toilets')} AS number_of_toilets,
  {_legal('legal')} AS legal, {_direction('direction')} AS direction, furniture, lat, lon, address, district, province
FROM a
"""

VALID_ROWS = f"""
WITH n AS ({NORMALIZED_ROWS}),
t AS (SELECT * REPLACE ({_double('lat')} AS lat, {_double('lon')} AS lon) FROM n)
SELECT seq, source, url_id, title, area, price, number_of_bedrooms, number_of_toilets, legal, lat, lon,
       district, province
FROM t
WHERE number_of_bedrooms <> 0 AND number_of_toilets <> 0 AND price <> 0 AND area <> 0
  AND lat IS NOT NULL AND lon IS NOT NULL
"""

_TRIM_CTES = f"""
v AS ({VALID_ROWS}),
l1 AS (SELECT quantile_cont(price, 0.90) AS q FROM v),
s1 AS (SELECT v.* FROM v, l1 WHERE v.price <= l1.q),
l2 AS (SELECT quantile_cont(number_of_bedrooms, 0.95) AS q FROM s1),
s2 AS (SELECT s1.* FROM s1, l2 WHERE s1.number_of_bedrooms <= l2.q),
l3 AS (SELECT quantile_cont(number_of_toilets, 0.95) AS q FROM s2),
s3 AS (SELECT s2.* FROM s2, l3 WHERE s2.number_of_toilets <= l3.q)
"""

TRIMMED_ROWS = f"""
WITH {_TRIM_CTES}
SELECT seq, source, url_id, price, number_of_bedrooms, number_of_toilets FROM s3
"""

_DICTIONARY_CTES = f"""
{_TRIM_CTES},
ranked AS (
  SELECT district, CASE source WHEN 'alpha' THEN 0 WHEN 'beta' THEN 1 ELSE 2 END AS rk, seq FROM s3
  WHERE district IS NOT NULL),
firsts AS (SELECT district, min(rk) AS rk FROM ranked GROUP BY district),
firsts2 AS (SELECT f.district, f.rk, min(r.seq) AS seq FROM firsts f JOIN ranked r
            ON r.district = f.district AND r.rk = f.rk GROUP BY f.district, f.rk),
fresh AS (SELECT * FROM firsts2 WHERE district NOT IN (SELECT district_name FROM district_names)),
dict AS (
  SELECT district_id, district_name, false AS is_new FROM district_names
  UNION ALL
  SELECT CAST((SELECT coalesce(max(district_id), -1) FROM district_names)
              + row_number() OVER (ORDER BY rk, seq) AS INTEGER), district, true FROM fresh)
"""

DISTRICT_DICTIONARY = f"WITH {_DICTIONARY_CTES} SELECT district_id, district_name, is_new FROM dict"

DISTRICT_DICTIONARY_READ_BACK = f"""
WITH {_DICTIONARY_CTES}
SELECT district_id, {_ws_trim('district_name')} AS district_name FROM dict
"""

_CLEAN_CTES = f"""
{_DICTIONARY_CTES},
clean AS (
  SELECT s3.seq, s3.source, s3.url_id, s3.title, s3.area, s3.price, s3.number_of_bedrooms,
         s3.number_of_toilets, s3.legal, s3.lat, s3.lon, s3.district, s3.province,
         {_type_label(_type_id('s3.title'))} AS property_type, {_type_id('s3.title')} AS property_type_id,
         coalesce(dict.district_id, -1) AS district_id
  FROM s3 LEFT JOIN dict ON dict.district_name = s3.district)
"""

CLEAN_ROWS = f"WITH {_CLEAN_CTES} SELECT * FROM clean"

_CATALOG_CTES = f"""
cat0 AS (
  SELECT CASE source_id WHEN 1 THEN 'alpha' WHEN 3 THEN 'beta' END AS source, {LEDGER_ID} AS url_id, url, seq
  FROM crawl_ledger WHERE source_id IN (1, 3)),
catalog AS (SELECT source, url_id, arg_max(url, seq) AS url FROM cat0 GROUP BY source, url_id),
cat_by_id AS (
  SELECT url_id, arg_max(source, CASE source WHEN 'alpha' THEN 0 ELSE 1 END) AS source,
         arg_max(url, CASE source WHEN 'alpha' THEN 0 ELSE 1 END) AS url
  FROM catalog GROUP BY url_id)
"""

URL_CATALOG = f"WITH {_CATALOG_CTES} SELECT source, url_id, url FROM catalog"

ORPHAN_ROWS = f"""
WITH {_CLEAN_CTES}, {_CATALOG_CTES}
SELECT seq, source, url_id FROM clean
WHERE url_id IS NULL OR url_id NOT IN (SELECT url_id FROM catalog WHERE url_id IS NOT NULL)
"""

_PREPARED_CTES = f"""
{_CLEAN_CTES}, {_CATALOG_CTES},
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url_id
             ORDER BY CASE source WHEN 'alpha' THEN 0 WHEN 'beta' THEN 1 ELSE 2 END DESC, seq DESC) AS rn
    FROM clean) WHERE rn = 1),
prepared AS (
  SELECT l.url_id, l.title,
    CASE WHEN l.area IS NULL OR isnan(l.area) THEN -1.0 ELSE l.area END AS area,
    CASE WHEN l.price IS NULL OR isnan(l.price) THEN -1.0 ELSE l.price END AS price,
    coalesce(l.number_of_bedrooms, -1) AS number_of_bedrooms, coalesce(l.number_of_toilets, -1) AS number_of_toilets,
    coalesce(l.legal, -1) AS legal, l.property_type, coalesce(l.property_type_id, -1) AS property_type_id,
    coalesce(l.district_id, -1) AS district_id, l.district AS district_name, l.province, true AS is_available,
    CASE WHEN l.lat IS NULL OR isnan(l.lat) THEN -1.0 ELSE l.lat END AS lat,
    CASE WHEN l.lon IS NULL OR isnan(l.lon) THEN -1.0 ELSE l.lon END AS lon,
    c.source, c.url, TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
  FROM last l JOIN cat_by_id c ON c.url_id = l.url_id)
"""

PREPARED_ROWS = f"WITH {_PREPARED_CTES} SELECT * FROM prepared"

_CONFORM_CTES = f"""
{_PREPARED_CTES},
rep AS (SELECT url_id FROM prepared WHERE url_id IS NOT NULL GROUP BY url_id HAVING count(*) > 1),
checked AS (
  SELECT p.*, CASE
    WHEN p.url_id IS NULL THEN 'url_id_null'
    WHEN length(p.url_id) > 30 THEN 'url_id_too_long'
    WHEN p.url_id IN (SELECT url_id FROM rep) THEN 'url_id_repeated'
    WHEN length(p.title) > 255 THEN 'title_too_long'
    WHEN length(p.property_type) > 50 THEN 'property_type_too_long'
    WHEN length(p.district_name) > 50 THEN 'district_name_too_long'
    WHEN length(p.province) > 50 THEN 'province_too_long'
    WHEN length(p.source) > 50 THEN 'source_too_long'
    WHEN length(p.url) > 512 THEN 'url_too_long'
  END AS reason FROM prepared p)
"""

CONFORM_REASONS = f"WITH {_CONFORM_CTES} SELECT url_id, reason FROM checked"

LOADED_LISTINGS = f"""
WITH {_CONFORM_CTES},
batch AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL)
SELECT b.url_id, b.title, b.area, b.price, b.number_of_bedrooms, b.number_of_toilets, b.legal, b.property_type,
       b.property_type_id, b.district_id, b.district_name, b.province, b.is_available, b.lat, b.lon, b.source,
       CASE WHEN l.url_id IS NOT NULL THEN l.url ELSE b.url END AS url, b.created_at, b.updated_at
FROM batch b LEFT JOIN listings l ON l.url_id = b.url_id
UNION ALL
SELECT * FROM listings WHERE url_id NOT IN (SELECT url_id FROM batch)
"""

LOAD_AUDIT = f"""
WITH {_PREPARED_CTES},
kinds AS (SELECT *, CASE WHEN starts_with(url_id, 'pr') THEN 'pr'
                         WHEN regexp_matches(url_id, '^[0-9]+$') THEN 'digits' ELSE 'other' END AS id_kind FROM clean),
j AS (SELECT k.id_kind, c.url FROM kinds k JOIN cat_by_id c ON c.url_id = k.url_id),
d AS (SELECT CASE WHEN starts_with(url_id, 'pr') THEN 'pr'
                  WHEN regexp_matches(url_id, '^[0-9]+$') THEN 'digits' ELSE 'other' END AS id_kind, url FROM prepared)
SELECT 'clean' AS stage, id_kind, count(*) AS rows, CAST(0 AS BIGINT) AS with_url FROM kinds GROUP BY id_kind
UNION ALL SELECT 'joined', id_kind, count(*), count(url) FROM j GROUP BY id_kind
UNION ALL SELECT 'deduped', id_kind, count(*), count(url) FROM d GROUP BY id_kind
"""

RAW_READ_BACK = """
SELECT nullif(title, '') AS title, nullif(url_id, '') AS url_id, nullif(area, '') AS area,
  nullif(width, '') AS width, nullif(price, '') AS price, nullif(direction, '') AS direction,
  nullif(number_of_bedrooms, '') AS number_of_bedrooms, nullif(number_of_toilets, '') AS number_of_toilets,
  nullif(furniture, '') AS furniture, nullif(legal, '') AS legal, nullif(lat, '') AS lat, nullif(lon, '') AS lon,
  nullif(address, '') AS address, nullif(district, '') AS district, nullif(province, '') AS province,
  nullif(source, '') AS source, seq
FROM raw_listings
"""

PRICE_REVISIONS = f"""
WITH p AS (SELECT source, url_id, seq, {_price('price', _number('area'))} AS price FROM raw_listings
           WHERE url_id IS NOT NULL),
r AS (SELECT source, url_id, seq, first(price) AS price FROM p WHERE price > 0 GROUP BY source, url_id, seq),
l AS (SELECT source, url_id, count(*) AS scrapes, min(seq) AS first_seq, max(seq) AS last_seq,
             arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price
      FROM r GROUP BY source, url_id)
SELECT *, last_price - first_price AS price_change,
  (last_price - first_price) / first_price AS change_share
FROM l WHERE scrapes > 1
"""
