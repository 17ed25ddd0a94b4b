-- activity_report_job
WITH e AS (
  SELECT DISTINCT event_id, coalesce(type = 'PushEvent', false) AS push, actor.id AS account, org.id AS org, repo.id AS repo,
         CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM archive_events WHERE created_at >= '2025-07-01T00:00:00Z' AND created_at < '2026-01-01T00:00:00Z'),
subjects AS (
  SELECT *, 'archive' AS level, CAST(NULL AS BIGINT) AS id FROM e
  UNION ALL SELECT *, 'organization', org FROM e WHERE org IS NOT NULL
  UNION ALL SELECT *, 'repository', repo FROM e WHERE repo IS NOT NULL)
SELECT month, level, id, count(*) AS events, count(*) FILTER (push) AS pushes, count(DISTINCT account) AS accounts
FROM subjects GROUP BY month, level, id
