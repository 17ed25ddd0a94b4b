-- graph_summaries
WITH RECURSIVE
pushes AS (
  SELECT event_id, actor.id AS user_id, actor.login AS login, repo.id AS repo_id,
         repo.name AS repo_name, created_at
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
members AS (SELECT DISTINCT repo_name AS repo, user_id FROM pushes),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight
  FROM members a JOIN members b ON a.repo = b.repo AND a.user_id < b.user_id
  GROUP BY 1, 2),
u AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT src, src FROM u
  UNION
  SELECT u.dst, reach.root FROM reach JOIN u ON u.src = reach.id WHERE reach.root < u.dst),
components AS (SELECT id AS vertex_id, min(root) AS component_id FROM reach GROUP BY id),
follow_lines AS (
  SELECT string_split_regex(line, '[ \t]+') AS f FROM follower_edges
  WHERE line <> '' AND NOT starts_with(line, '#')),
fedges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, count(*) AS weight
  FROM follow_lines GROUP BY 1, 2),
fu AS (SELECT src, dst FROM fedges UNION SELECT dst, src FROM fedges),
freach(id, root) AS (
  SELECT src, src FROM fu
  UNION
  SELECT fu.dst, freach.root FROM freach JOIN fu ON fu.src = freach.id WHERE freach.root < fu.dst),
fcomponents AS (SELECT id AS vertex_id, min(root) AS component_id FROM freach GROUP BY id),
cs AS (SELECT component_id, count(*) AS size FROM components GROUP BY 1),
fs AS (SELECT component_id, count(*) AS size FROM fcomponents GROUP BY 1)
SELECT 'collaboration' AS graph, (SELECT count(*) FROM components) AS vertices,
       CAST((SELECT coalesce(sum(weight), 0) FROM edges) AS BIGINT) AS edges, (SELECT count(*) FROM edges) AS pairs,
       (SELECT count(*) FROM cs) AS components, (SELECT coalesce(max(size), 0) FROM cs) AS largest
UNION ALL
SELECT 'follower', (SELECT count(*) FROM fcomponents),
       CAST((SELECT coalesce(sum(weight), 0) FROM fedges) AS BIGINT), (SELECT count(*) FROM fedges),
       (SELECT count(*) FROM fs), (SELECT coalesce(max(size), 0) FROM fs)
