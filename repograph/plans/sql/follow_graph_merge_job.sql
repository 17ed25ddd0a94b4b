-- follow_graph_merge_job
WITH
dump AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS t
  FROM user_dump),
users AS (
  SELECT file_name, line_no, CAST(t[1] AS BIGINT) AS user_id,
         CASE WHEN len(t) >= 2 THEN t[2] END AS login, t[2:] AS attrs
  FROM dump
  WHERE regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL),
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
names AS (
  SELECT nullif(translate(trim(actor.login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name, actor.id AS id
  FROM archive_events WHERE actor.id IS NOT NULL
  UNION
  SELECT nullif(translate(trim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), user_id FROM users),
known AS (SELECT name, min(id) AS id FROM names WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) = 1),
both_sources AS (
  SELECT a.id AS src, b.id AS dst, true AS in_lists, false AS in_edges
  FROM follow_csv
  JOIN known a ON a.name = nullif(translate(trim(f_login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
  JOIN known b ON b.name = nullif(translate(trim(u_login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
  UNION ALL
  SELECT src, dst, false, true FROM fedges)
SELECT src, dst, bool_or(in_lists) AS in_lists, bool_or(in_edges) AS in_edges FROM both_sources GROUP BY 1, 2
