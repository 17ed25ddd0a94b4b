-- follower_vertex_logins
WITH
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
directory AS (
  SELECT user_id, login FROM (
    SELECT actor.id AS user_id, actor.login AS login,
           row_number() OVER (PARTITION BY actor.id
                              ORDER BY created_at DESC NULLS LAST, actor.login DESC) AS rn
    FROM archive_events
    WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> '')
  WHERE rn = 1),
ids AS (SELECT src AS user_id FROM fedges UNION SELECT dst FROM fedges)
SELECT ids.user_id, login FROM ids LEFT JOIN directory USING (user_id)
