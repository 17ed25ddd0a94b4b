-- graph_database_job
SELECT 'pushed_to' AS relation, actor.id AS source_id, repo.id AS target_id, count(DISTINCT event_id) AS weight FROM archive_events
WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND actor.login <> '' AND repo.id IS NOT NULL AND repo.name <> '' GROUP BY ALL
UNION ALL
SELECT 'owned_by', repo.id, org.id, count(DISTINCT event_id) FROM archive_events WHERE repo.id IS NOT NULL AND org.id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'follows', CAST(p[1] AS BIGINT), CAST(p[2] AS BIGINT), count(*)
FROM (SELECT regexp_split_to_array(trim(line), '\s+') AS p FROM follower_edges WHERE trim(line) <> '' AND line NOT LIKE '#%') GROUP BY ALL
