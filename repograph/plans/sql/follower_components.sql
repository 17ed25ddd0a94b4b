-- follower_components
WITH RECURSIVE
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
fe AS (SELECT src, dst FROM fedges),
u AS (SELECT src, dst FROM fe UNION SELECT dst, src FROM fe),
reach(id, root) AS (
  SELECT src, src FROM u
  UNION
  SELECT u.dst, reach.root FROM reach JOIN u ON u.src = reach.id WHERE reach.root < u.dst),
components AS (SELECT id AS vertex_id, min(root) AS component_id FROM reach GROUP BY id)
SELECT vertex_id, component_id FROM components
