-- contributor_retention
WITH
pushes AS (
  SELECT event_id, actor.id AS user_id, actor.login AS login, repo.id AS repo_id,
         repo.name AS repo_name, created_at
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
months AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS m FROM pushes
  WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
cohorts AS (SELECT user_id, min(m) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM cohorts GROUP BY 1),
grid AS (
  SELECT cohort, users, k AS months_later, (cohort + to_months(k::INT))::DATE AS m
  FROM sizes, range(0, 6) AS r(k) WHERE cohort + to_months(k::INT) < DATE '2026-01-01')
SELECT g.cohort, CAST(g.months_later AS INT) AS months_later, g.users, count(c.user_id) AS active
FROM grid g LEFT JOIN (cohorts c JOIN months USING (user_id)) ON c.cohort = g.cohort AND months.m = g.m
GROUP BY ALL
