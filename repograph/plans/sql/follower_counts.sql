-- follower_counts
WITH
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
ids AS (SELECT src AS user_id FROM fedges UNION SELECT dst FROM fedges)
SELECT user_id,
  CAST(coalesce((SELECT sum(weight) FROM fedges WHERE dst = user_id), 0) AS BIGINT) AS in_edges,
  CAST(coalesce((SELECT sum(weight) FROM fedges WHERE src = user_id), 0) AS BIGINT) AS out_edges,
  (SELECT count(*) FROM fedges WHERE dst = user_id AND src <> user_id) AS followers
FROM ids
