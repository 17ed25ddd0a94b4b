-- related_repositories
WITH
pushes AS (
  SELECT event_id, actor.id AS user_id, actor.login AS login, repo.id AS repo_id,
         repo.name AS repo_name, created_at
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
members AS (SELECT DISTINCT repo_id, user_id FROM pushes),
sizes AS (SELECT repo_id, count(*) AS n FROM members GROUP BY 1),
pairs AS (
  SELECT a.repo_id, b.repo_id AS related_id, count(*) AS shared
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, shared / (a.n + b.n - shared)::DOUBLE AS similarity
  FROM pairs p JOIN sizes a ON a.repo_id = p.repo_id JOIN sizes b ON b.repo_id = p.related_id)
SELECT repo_id,
       CAST(row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared DESC, related_id) AS INT) AS position,
       related_id, shared, similarity
FROM scored QUALIFY position <= 5
