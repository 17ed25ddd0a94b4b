-- event_type_counts
SELECT type, count(*) AS events, count(DISTINCT event_id) AS distinct_events FROM archive_events GROUP BY 1
