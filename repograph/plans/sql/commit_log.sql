-- commit_log
WITH
pushes AS (
  SELECT event_id, actor.id AS user_id, actor.login AS login, repo.id AS repo_id,
         repo.name AS repo_name, created_at, payload
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
listed AS (
  SELECT *, json_extract(payload, '$.commits') AS c FROM pushes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
arrays AS (SELECT * FROM listed WHERE json_type(c) = 'ARRAY'),
entries AS (
  SELECT * EXCLUDE (c, payload), json_extract(c, '$[' || i || ']') AS e, i
  FROM (SELECT *, unnest(range(0, json_array_length(c)::BIGINT)) AS i FROM arrays)),
commits AS (
  SELECT *, json_extract_string(e, '$.sha') AS sha,
         CASE WHEN json_type(e, '$.message') = 'VARCHAR' THEN json_extract_string(e, '$.message') END AS message
  FROM entries WHERE json_type(e, '$.sha') = 'VARCHAR')
SELECT repo_id, sha, event_id, user_id, created_at AS pushed_at, message FROM commits WHERE sha <> ''
QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY created_at NULLS LAST, event_id, i) = 1
