-- login_history
WITH
a AS (
  SELECT actor.id AS user_id, actor.login AS login, created_at FROM archive_events
  WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> ''),
h AS (SELECT user_id, login, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS events FROM a GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY user_id) AS logins FROM h
