-- contributor_paths
WITH e AS (
  SELECT actor.id AS u, repo.id AS r, type, (created_at, event_id) AS moment,
         type = 'PushEvent' AND coalesce(actor.login, '') <> '' AND coalesce(repo.name, '') <> '' AS push
  FROM archive_events
  WHERE actor.id IS NOT NULL AND repo.id IS NOT NULL AND created_at IS NOT NULL AND type IS NOT NULL),
firsts AS (SELECT u, r, min(moment) AS moment FROM e WHERE push GROUP BY ALL),
steps AS (
  SELECT u, r, type, min(e.moment) AS moment FROM e JOIN firsts f USING (u, r)
  WHERE e.moment < f.moment AND type <> 'PushEvent' GROUP BY ALL),
paths AS (SELECT u, r, string_agg(type, '>' ORDER BY moment) AS path FROM steps GROUP BY ALL)
SELECT coalesce(path, '') AS path, count(*) AS contributors, count(DISTINCT r) AS repos
FROM firsts LEFT JOIN paths USING (u, r) GROUP BY ALL
