-- events_to_communities_job
WITH RECURSIVE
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
pushes AS (SELECT * FROM clean WHERE type = 'PushEvent'),
members AS (SELECT DISTINCT repo_name AS repo, user_id FROM pushes),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight
  FROM members a JOIN members b ON a.repo = b.repo AND a.user_id < b.user_id
  GROUP BY 1, 2),
u AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT src, src FROM u
  UNION
  SELECT u.dst, reach.root FROM reach JOIN u ON u.src = reach.id WHERE reach.root < u.dst),
components AS (SELECT id AS vertex_id, min(root) AS component_id FROM reach GROUP BY id),
deg AS (SELECT v AS vertex_id, sum(weight) AS degree FROM (SELECT src AS v, weight FROM edges UNION ALL SELECT dst, weight FROM edges) GROUP BY 1),
e AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
w AS (SELECT src, dst, weight::DOUBLE / sum(weight) OVER (PARTITION BY src) AS w FROM e),
d(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, 0.85::DOUBLE * sum(d.delta * w.w)
  FROM d JOIN w ON w.src = d.id
  WHERE d.delta > 0.0001
  GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS r FROM d GROUP BY id),
ranks AS (SELECT id AS user_id, r * count(*) OVER () / sum(r) OVER () AS rank FROM r)
SELECT c.vertex_id, c.component_id, CAST(deg.degree AS BIGINT) AS degree, ranks.rank
FROM components c JOIN deg USING (vertex_id) JOIN ranks ON ranks.user_id = c.vertex_id
