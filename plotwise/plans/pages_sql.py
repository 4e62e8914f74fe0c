"""Reference SQL for the index-page link jobs (DuckDB). Anchors are found
with regular expressions over start tags and JSON paths, independently of
the HTML parser the Spark jobs use."""

_LINKS = """
ok AS (SELECT * FROM fetched_pages WHERE page_kind = 'index' AND http_status = 200 AND error IS NULL),
tags AS (SELECT source, seq, fetched_at, unnest(regexp_extract_all(body, '<a\\s[^>]*>')) AS tag
         FROM ok WHERE source = 'alpha' AND body IS NOT NULL),
attrs AS (
  SELECT source, seq, fetched_at,
    regexp_extract(tag, '\\sclass="([^"]*)"', 1) AS cls,
    regexp_matches(tag, '\\sdata-product-id=') AS has_pid,
    regexp_extract(tag, '\\sdata-product-id="([^"]*)"', 1) AS pid,
    regexp_matches(tag, '\\shref=') AS has_href,
    replace(regexp_extract(tag, '\\shref="([^"]*)"', 1), '&amp;', '&') AS href
  FROM tags),
alpha_links AS (
  SELECT source, 'https://www.alpha-homes.example' || href AS url, seq, fetched_at,
         nullif(regexp_extract('https://www.alpha-homes.example' || href, '(pr[0-9]+)', 1), '') AS url_id
  FROM attrs
  WHERE list_contains(string_split(cls, ' '), 'js__product-link-for-product-id')
    AND has_href AND NOT (has_pid AND pid = '0')),
beta_ads AS (
  SELECT source, seq, fetched_at, unnest(from_json(json_extract(body, '$.ads'), '[{"list_id": "BIGINT"}]')) AS ad
  FROM ok WHERE source = 'beta' AND body IS NOT NULL AND json_valid(body)),
beta_links AS (
  SELECT source, 'https://www.beta-market.example/mua-ban-bat-dong-san/' || CAST(ad.list_id AS VARCHAR) || '.htm' AS url,
         seq, fetched_at, CAST(ad.list_id AS VARCHAR) AS url_id
  FROM beta_ads WHERE ad.list_id IS NOT NULL),
links AS (SELECT * FROM alpha_links UNION ALL SELECT * FROM beta_links)
"""

FRONTIER_LINKS = f"""
WITH {_LINKS}
SELECT DISTINCT l.source, l.url, l.url_id FROM links l
WHERE NOT EXISTS (SELECT 1 FROM listings s WHERE s.source = l.source AND s.url_id = l.url_id)
"""

FRONTIER_READ_BACK = f"""
WITH {_LINKS}
SELECT DISTINCT l.source, l.url FROM links l
WHERE NOT EXISTS (SELECT 1 FROM listings s WHERE s.source = l.source AND s.url_id = l.url_id)
"""

LINKS_TO_CRAWL = f"""
WITH {_LINKS},
led AS (
  SELECT CASE source_id WHEN 1 THEN 'alpha' WHEN 3 THEN 'beta' END AS source,
         regexp_replace(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\.0$', '\\1') AS url_id
  FROM crawl_ledger WHERE source_id IN (1, 3)),
fresh AS (SELECT * FROM links l WHERE NOT EXISTS (
  SELECT 1 FROM led WHERE led.source = l.source AND led.url_id IS NOT DISTINCT FROM l.url_id))
SELECT source, url_id, first(url ORDER BY fetched_at, seq, url) AS url FROM fresh GROUP BY source, url_id
"""

FAILED_INDEX_URLS = """
WITH idx AS (SELECT * FROM fetched_pages WHERE page_kind = 'index'),
tried AS (
  SELECT source, url, fetched_at,
    http_status = 200 AND error IS NULL AND (source <> 'alpha' OR
      len(list_filter(regexp_extract_all(coalesce(body, ''), '<a\\s[^>]*>'),
          lambda t: list_contains(string_split(regexp_extract(t, '\\sclass="([^"]*)"', 1), ' '),
                                  'js__product-link-for-product-id'))) > 0) AS ok
  FROM idx)
SELECT source, url, count(*) AS attempts, max(fetched_at) AS last_fetched_at FROM tried
GROUP BY source, url HAVING NOT bool_or(coalesce(ok, false))
"""
