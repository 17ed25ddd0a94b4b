-- archive_merge_job
WITH
raw AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt
  FROM archive_lines),
parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw),
typed AS (
  SELECT *,
    json_type(j, '$.id') AS id_t, json_extract_string(j, '$.id') AS id_s,
    json_type(j, '$.type') AS type_t, json_extract_string(j, '$.type') AS type_s,
    json_type(j, '$.actor.id') AS aid_t, json_type(j, '$.actor.login') AS alogin_t,
    json_extract_string(j, '$.actor.login') AS alogin,
    json_type(j, '$.repo.id') AS rid_t, json_type(j, '$.repo.name') AS rname_t,
    json_extract_string(j, '$.repo.name') AS rname,
    json_type(j, '$.created_at') AS ts_t, json_extract_string(j, '$.created_at') AS ts_s
  FROM parsed),
checked AS (
  SELECT *, CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN NOT coalesce(id_t IN ('BIGINT', 'UBIGINT')
                      OR (id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+')
                          AND TRY_CAST(id_s AS BIGINT) IS NOT NULL), false) THEN 'bad_id'
    WHEN NOT coalesce(type_t = 'VARCHAR' AND type_s <> '', false) THEN 'bad_type'
    WHEN NOT coalesce(aid_t IN ('BIGINT', 'UBIGINT') AND alogin_t = 'VARCHAR' AND alogin <> '', false)
      THEN 'bad_actor'
    WHEN NOT coalesce(rid_t IN ('BIGINT', 'UBIGINT') AND rname_t = 'VARCHAR' AND rname <> '', false)
      THEN 'bad_repo'
    WHEN NOT coalesce(ts_t = 'VARCHAR'
                      AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                      AND TRY_STRPTIME(ts_s, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) THEN 'bad_time'
    END AS reason
  FROM typed),
clean AS (
  SELECT file_name, line_no, CAST(id_s AS BIGINT) AS event_id, type_s AS type,
         CAST(json_extract_string(j, '$.actor.id') AS BIGINT) AS user_id, alogin AS login,
         CAST(json_extract_string(j, '$.repo.id') AS BIGINT) AS repo_id, rname AS repo_name,
         CAST(STRPTIME(ts_s, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_at
  FROM checked WHERE reason IS NULL),
usable AS (
  SELECT DISTINCT event_id, type, actor.id AS user_id, actor.login AS login, repo.id AS repo_id, repo.name AS repo_name,
         created_at, 'archive' AS source, '' AS file_name, 0 AS line_no
  FROM archive_events
  WHERE type <> '' AND actor.id IS NOT NULL AND actor.login <> '' AND repo.id IS NOT NULL AND repo.name <> ''
    AND created_at IS NOT NULL
  UNION ALL
  SELECT event_id, type, user_id, login, repo_id, repo_name, created_at, 'file', file_name, line_no FROM clean)
SELECT event_id, type, user_id, login, repo_id, repo_name, created_at, source FROM usable
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source, file_name, line_no) = 1
