-- streaming_work_sessions
WITH e AS (
  SELECT DISTINCT event_id, actor.id AS user_id, created_at, coalesce(type = 'PushEvent', false) AS push, repo.id AS repo
  FROM archive_events WHERE actor.id IS NOT NULL AND created_at IS NOT NULL),
opened AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 2 HOUR, true) AS opens
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)),
placed AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS session FROM opened)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
       count(*) FILTER (push) AS pushes, count(DISTINCT repo) AS repos
FROM placed GROUP BY user_id, session
