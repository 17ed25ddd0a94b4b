-- trending_repositories
WITH stars AS (
  SELECT CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week, repo.id AS repo_id,
         count(DISTINCT actor.id) AS stars
  FROM archive_events
  WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND repo.id IS NOT NULL
    AND created_at >= '2025-07-01T00:00:00Z' AND created_at < '2026-01-01T00:00:00Z'
  GROUP BY ALL),
rises AS (
  SELECT a.*, a.stars - coalesce(b.stars, 0) AS rise
  FROM stars a LEFT JOIN stars b ON b.repo_id = a.repo_id AND b.week = a.week - 7),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, stars DESC, repo_id) AS position
  FROM rises WHERE rise > 0)
SELECT week, position, repo_id, stars, rise FROM placed WHERE position <= 10
