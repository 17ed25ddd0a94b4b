-- collaboration_graph_job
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
components AS (SELECT id AS vertex_id, min(root) AS component_id FROM reach GROUP BY id)
SELECT vertex_id, component_id FROM components
