-- collaboration_degrees
WITH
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
deg AS (SELECT v AS vertex_id, sum(weight) AS degree FROM (SELECT src AS v, weight FROM edges UNION ALL SELECT dst, weight FROM edges) GROUP BY 1)
SELECT vertex_id, CAST(degree AS BIGINT) AS degree FROM deg
