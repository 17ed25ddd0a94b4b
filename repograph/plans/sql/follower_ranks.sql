-- follower_ranks
WITH RECURSIVE
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
e AS (SELECT * FROM fedges),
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
SELECT user_id, rank FROM ranks
