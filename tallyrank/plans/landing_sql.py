"""DuckDB statements stating what the page manifest and audit return."""

COUNTED = """
counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fecha_proceso, page_no
                                 ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST) AS rn
    FROM board_pages
  ) WHERE rn = 1
)"""

MANIFEST = """
first_pages AS (
  SELECT fecha_proceso, url AS base,
         TRY_CAST(nullif(regexp_extract(
             regexp_extract(html, '(?i)<ul\\b[^>]*?\\bclass\\s*=\\s*["''](?:[^"'']*\\s)?ipsPagination(?:\\s[^"'']*)?["''][^>]*>', 0),
             '(?i)\\bdata-pages\\s*=\\s*["'']?\\s*(\\d+)', 1), '') AS INTEGER) AS n
  FROM counted WHERE page_no = 1 AND status = 200
),
manifest AS (
  SELECT fecha_proceso, CAST(p AS INTEGER) AS page_no,
         CASE WHEN p = 1 THEN base ELSE base || 'page/' || CAST(p AS VARCHAR) || '/' END AS url
  FROM first_pages, generate_series(1, n) g(p)
  WHERE n >= 1
)"""

PAGE_MANIFEST_SQL = f"WITH {COUNTED}, {MANIFEST} SELECT fecha_proceso, page_no, url FROM manifest"

AUDIT_PAGES_SQL = f"""
WITH {COUNTED}, {MANIFEST},
judged AS (
  SELECT m.fecha_proceso, m.page_no,
         CASE WHEN c.fetch_id IS NULL THEN 'missing'
              WHEN c.status IS NULL OR c.status <> 200 THEN 'bad_status'
              WHEN NOT coalesce(regexp_matches(c.html,
                   '(?i:<table\\b)[^>]*?\\s(?i:class)\\s*=\\s*"ipsTable ipsTable_responsive ipsTable_zebra"'), false)
               AND NOT coalesce(regexp_matches(c.html,
                   '(?i:<table\\b)[^>]*?\\s(?i:class)\\s*=\\s*''ipsTable ipsTable_responsive ipsTable_zebra'''), false)
                THEN 'no_table'
              ELSE 'ok' END AS verdict
  FROM manifest m LEFT JOIN counted c ON c.fecha_proceso = m.fecha_proceso AND c.page_no = m.page_no
)
SELECT fecha_proceso, page_no, verdict, bool_and(verdict = 'ok') OVER (PARTITION BY fecha_proceso) AS snapshot_ok
FROM judged
"""
