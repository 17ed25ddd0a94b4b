-- repo_name_history
WITH
a AS (
  SELECT repo.id AS repo_id, repo.name AS repo_name, created_at, type FROM archive_events
  WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
h AS (SELECT repo_id, repo_name, min(created_at) AS first_seen, max(created_at) AS last_seen,
  count(*) AS events, count(*) FILTER (WHERE type = 'PushEvent') AS pushes FROM a GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY repo_id) AS names FROM h
