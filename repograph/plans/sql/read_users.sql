-- read_users
WITH
dump AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS t
  FROM user_dump),
users AS (
  SELECT file_name, line_no, CAST(t[1] AS BIGINT) AS user_id,
         CASE WHEN len(t) >= 2 THEN t[2] END AS login, t[2:] AS attrs
  FROM dump
  WHERE regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL)
SELECT file_name, line_no, user_id, login, attrs FROM users
