-- activity_shifts: every split of all 184 days, compared as fractions of whole numbers
WITH pushes AS (
  SELECT DISTINCT event_id, repo.id AS repo_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) - DATE '2025-07-01' AS d
  FROM archive_events
  WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND actor.login <> '' AND repo.id IS NOT NULL AND repo.name <> ''
    AND created_at >= '2025-07-01T00:00:00Z' AND created_at < '2026-01-01T00:00:00Z'),
days AS (SELECT unnest(range(184)) AS d),
series AS (
  SELECT r.repo_id, days.d, count(p.event_id) AS n
  FROM (SELECT DISTINCT repo_id FROM pushes) r CROSS JOIN days LEFT JOIN pushes p ON p.repo_id = r.repo_id AND p.d = days.d
  GROUP BY ALL),
split AS (
  SELECT repo_id, d, coalesce(sum(n) OVER (PARTITION BY repo_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s,
         sum(n) OVER (PARTITION BY repo_id) AS total, min(n) OVER (PARTITION BY repo_id) AS least, max(n) OVER (PARTITION BY repo_id) AS most
  FROM series),
gains AS (
  SELECT *, CAST((s * s * (184 - d) + (total - s) * (total - s) * d) * 1000000000 // (d * (184 - d)) AS HUGEINT) AS gain
  FROM split WHERE d > 0 AND least < most)
SELECT repo_id, DATE '2025-07-01' + CAST(d AS INTEGER) AS shifted_on, s / d AS mean_before, (total - s) / (184 - d) AS mean_after
FROM (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY gain DESC, d) AS k FROM gains) WHERE k = 1
