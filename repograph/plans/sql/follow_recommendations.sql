-- follow_recommendations
WITH
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
follows AS (SELECT src, dst FROM fedges WHERE src <> dst),
scores AS (
  SELECT a.src AS user_id, b.dst AS candidate_id, count(*) AS score
  FROM follows a JOIN follows b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS INT) AS position,
       candidate_id, score
FROM scores WHERE (user_id, candidate_id) NOT IN (SELECT (src, dst) FROM follows)
QUALIFY position <= 5
