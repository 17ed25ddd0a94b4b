-- influence_reach
WITH f AS (
  SELECT DISTINCT CAST(p[1] AS BIGINT) AS src, CAST(p[2] AS BIGINT) AS dst
  FROM (SELECT regexp_split_to_array(trim(line), '\s+') AS p FROM follower_edges WHERE trim(line) <> '' AND line NOT LIKE '#%')
  WHERE CAST(p[1] AS BIGINT) <> CAST(p[2] AS BIGINT)),
e AS (
  SELECT actor.id AS u, repo.id AS r, created_at AS moment,
         coalesce(type = 'PushEvent' AND actor.login <> '' AND repo.name <> '', false) AS push
  FROM archive_events WHERE actor.id IS NOT NULL AND repo.id IS NOT NULL AND created_at IS NOT NULL),
starts AS (SELECT u, r, min(moment) AS started FROM e WHERE push GROUP BY u, r),
arrivals AS (SELECT u, r, min(moment) AS arrived FROM e GROUP BY u, r),
counted AS (
  SELECT f.dst, f.src, s.r FROM f JOIN starts s ON s.u = f.dst JOIN arrivals a ON a.u = f.src AND a.r = s.r WHERE arrived > started)
SELECT dst AS user_id, any_value(n) AS followers, count(DISTINCT src) AS reached, count(DISTINCT r) AS repos, count(*) AS arrivals
FROM counted JOIN (SELECT dst, count(*) AS n FROM f GROUP BY dst) USING (dst) GROUP BY dst
