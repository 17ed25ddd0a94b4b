-- contributor_ranks
WITH RECURSIVE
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
e AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
w AS (SELECT src, dst, weight::DOUBLE / sum(weight) OVER (PARTITION BY src) AS w FROM e),
d(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, 0.85::DOUBLE * sum(d.delta * w.w)
  FROM d JOIN w ON w.src = d.id
  WHERE d.delta > 0.0001
  GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS r FROM d GROUP BY id),
ranks AS (SELECT id AS user_id, r * count(*) OVER () / sum(r) OVER () AS rank FROM r)
SELECT user_id, rank FROM ranks
