-- repo_bus_factor
WITH
pushes AS (
  SELECT actor.id AS user_id, repo.id AS repo_id
  FROM archive_events
  WHERE type = 'PushEvent'
    AND actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL AND repo.name <> ''),
per_user AS (SELECT repo_id, user_id, count(*) AS n FROM pushes GROUP BY 1, 2),
ranked AS (
  SELECT repo_id, n,
         row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, user_id) AS pos,
         sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, user_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY repo_id) AS pushes,
         count(*) OVER (PARTITION BY repo_id) AS pushers
  FROM per_user)
SELECT repo_id, min(pos) AS bus_factor, CAST(pushes AS BIGINT) AS pushes, pushers
FROM ranked WHERE cum * 2 >= pushes GROUP BY repo_id, pushes, pushers
