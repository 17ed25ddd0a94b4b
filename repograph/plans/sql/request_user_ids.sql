-- request_user_ids
WITH
directory AS (
  SELECT user_id, login FROM (
    SELECT actor.id AS user_id, actor.login AS login,
           row_number() OVER (PARTITION BY actor.id
                              ORDER BY created_at DESC NULLS LAST, actor.login DESC) AS rn
    FROM archive_events
    WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL AND actor.login <> '')
  WHERE rn = 1),
req AS (SELECT DISTINCT login FROM roster_requests WHERE login IS NOT NULL),
ids AS (SELECT req.login, directory.user_id FROM req LEFT JOIN directory USING (login))
SELECT login, user_id FROM ids
