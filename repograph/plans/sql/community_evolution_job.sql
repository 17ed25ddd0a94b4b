-- community_evolution_job
WITH RECURSIVE m AS (
  SELECT DISTINCT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, repo.name AS r, actor.id AS u
  FROM archive_events
  WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND actor.login <> '' AND repo.id IS NOT NULL AND repo.name <> ''
    AND created_at >= '2025-07-01T00:00:00Z' AND created_at < '2026-01-01T00:00:00Z'),
near AS (SELECT DISTINCT a.month, a.u, b.u AS v FROM m a JOIN m b ON a.month = b.month AND a.r = b.r AND a.u <> b.u),
reach AS (
  SELECT DISTINCT month, u, u AS v FROM near
  UNION
  SELECT reach.month, reach.u, near.v FROM reach JOIN near ON near.month = reach.month AND near.u = reach.v),
members AS (SELECT month, u, min(v) AS c FROM reach GROUP BY month, u),
sizes AS (SELECT month, c, count(*) AS size FROM members GROUP BY month, c),
pairs AS (
  SELECT a.month, a.c, b.c AS p, count(*) AS shared
  FROM members a JOIN members b ON a.u = b.u AND a.month = b.month + INTERVAL 1 MONTH GROUP BY ALL),
earlier AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, c AS p, size FROM sizes WHERE month < DATE '2025-12-01')
SELECT coalesce(s.month, e.month) AS month, s.c AS component_id, s.size, e.p AS previous_id, e.size AS previous_size,
       coalesce(shared, 0) AS shared
FROM (SELECT s.*, p, shared FROM sizes s LEFT JOIN pairs USING (month, c)) s FULL JOIN earlier e ON s.month = e.month AND s.p = e.p
