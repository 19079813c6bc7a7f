"""DuckDB statement of the merged file set (tables as views)."""

MERGE_INBOXES_SQL = r"""
WITH f AS (
  SELECT DISTINCT path, modification_time,
         CASE WHEN starts_with(path, '/data/inbox/') THEN 'inbox'
              WHEN starts_with(path, '/data/upload/') THEN 'upload' END AS origin,
         CASE WHEN starts_with(path, '/data/inbox/') THEN 0
              WHEN starts_with(path, '/data/upload/') THEN 1 END AS prio,
         regexp_extract(path, '([^/]*)$', 1) AS filename
  FROM inbox_files
)
SELECT filename, arg_max(path, (prio, modification_time, path)) AS path,
       arg_max(origin, (prio, modification_time, path)) AS origin, count(DISTINCT origin) > 1 AS replaced
FROM f WHERE origin IS NOT NULL GROUP BY filename
"""
