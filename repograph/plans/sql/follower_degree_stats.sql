-- follower_degree_stats
WITH
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
deg AS (SELECT v, sum(weight) AS degree FROM (SELECT src AS v, weight FROM fedges UNION ALL SELECT dst, weight FROM fedges) GROUP BY 1)
SELECT count(*) AS n, avg(degree) AS mean, stddev_pop(degree) AS stdev,
       CAST(min(degree) AS BIGINT) AS min, CAST(max(degree) AS BIGINT) AS max FROM deg
