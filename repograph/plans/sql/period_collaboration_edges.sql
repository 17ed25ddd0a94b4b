-- period_collaboration_edges
WITH
pushes AS (
  SELECT event_id, actor.id AS user_id, actor.login AS login, repo.id AS repo_id,
         repo.name AS repo_name, created_at
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
period AS (
  SELECT * FROM pushes
  WHERE created_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
members AS (SELECT DISTINCT repo_name AS repo, user_id FROM period),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight
  FROM members a JOIN members b ON a.repo = b.repo AND a.user_id < b.user_id
  GROUP BY 1, 2)
SELECT src, dst, weight FROM edges
