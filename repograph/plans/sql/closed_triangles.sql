-- closed_triangles: every pair of collaborators of each user, tried one by one
WITH m AS (
  SELECT DISTINCT repo.name AS r, actor.id AS u FROM archive_events
  WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND actor.login <> '' AND repo.id IS NOT NULL AND repo.name <> ''),
near AS (SELECT DISTINCT a.u, b.u AS v FROM m a JOIN m b ON a.r = b.r AND a.u <> b.u),
degree AS (SELECT u, count(*) AS k FROM near GROUP BY u),
closed AS (
  SELECT x.u, count(*) AS n FROM near x JOIN near y ON x.u = y.u AND x.v < y.v JOIN near z ON z.u = x.v AND z.v = y.v GROUP BY x.u)
SELECT u AS user_id, coalesce(n, 0) AS triangles, CASE WHEN k > 1 THEN coalesce(n, 0) / (k * (k - 1) / 2) END AS clustering
FROM degree LEFT JOIN closed USING (u)
