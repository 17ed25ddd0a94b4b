-- mutual_follows
WITH
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM follow_lines),
ids AS (SELECT src AS user_id FROM fedges UNION SELECT dst FROM fedges),
p AS (SELECT src, dst FROM fedges WHERE src <> dst)
SELECT user_id,
  (SELECT count(*) FROM p WHERE p.src = user_id) AS following,
  (SELECT count(*) FROM p WHERE p.dst = user_id) AS followers,
  (SELECT count(*) FROM p a JOIN p b ON a.dst = b.src AND b.dst = a.src WHERE a.src = user_id) AS mutual
FROM ids
