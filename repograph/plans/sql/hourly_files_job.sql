-- hourly_files_job
WITH
raw AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt
  FROM archive_lines),
parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw),
typed AS (
  SELECT *,
    json_type(j, '$.id') AS id_t, json_extract_string(j, '$.id') AS id_s,
    json_type(j, '$.type') AS type_t, json_extract_string(j, '$.type') AS type_s,
    json_type(j, '$.actor.id') AS aid_t, json_type(j, '$.actor.login') AS alogin_t,
    json_extract_string(j, '$.actor.login') AS alogin,
    json_type(j, '$.repo.id') AS rid_t, json_type(j, '$.repo.name') AS rname_t,
    json_extract_string(j, '$.repo.name') AS rname,
    json_type(j, '$.created_at') AS ts_t, json_extract_string(j, '$.created_at') AS ts_s
  FROM parsed),
checked AS (
  SELECT *, CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN NOT coalesce(id_t IN ('BIGINT', 'UBIGINT')
                      OR (id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+')
                          AND TRY_CAST(id_s AS BIGINT) IS NOT NULL), false) THEN 'bad_id'
    WHEN NOT coalesce(type_t = 'VARCHAR' AND type_s <> '', false) THEN 'bad_type'
    WHEN NOT coalesce(aid_t IN ('BIGINT', 'UBIGINT') AND alogin_t = 'VARCHAR' AND alogin <> '', false)
      THEN 'bad_actor'
    WHEN NOT coalesce(rid_t IN ('BIGINT', 'UBIGINT') AND rname_t = 'VARCHAR' AND rname <> '', false)
      THEN 'bad_repo'
    WHEN NOT coalesce(ts_t = 'VARCHAR'
                      AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                      AND TRY_STRPTIME(ts_s, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) THEN 'bad_time'
    END AS reason
  FROM typed),
named AS (
  SELECT *, TRY_STRPTIME(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}-([0-9]|1[0-9]|2[0-3]))\.json\.gz$', 2),
                         '%Y-%m-%d-%H') AS hour
  FROM checked),
hours AS (
  SELECT hour, CAST(epoch(hour) - epoch(lag(hour) OVER (ORDER BY hour)) AS BIGINT) // 3600 - 1 AS missing_hours
  FROM (SELECT DISTINCT hour FROM named WHERE hour IS NOT NULL))
SELECT file_name, any_value(hour) AT TIME ZONE 'UTC' AS hour, count(*) AS lines,
       count(*) FILTER (reason IS NULL) AS events,
       count(*) FILTER (reason = 'malformed') AS broken,
       count(*) FILTER (reason <> 'malformed') AS invalid,
       CASE WHEN any_value(hour) IS NOT NULL THEN
         count(*) FILTER (reason IS NULL AND STRPTIME(ts_s, '%Y-%m-%dT%H:%M:%SZ') < hour) END AS late,
       any_value(missing_hours) AS missing_hours
FROM named LEFT JOIN hours USING (hour)
GROUP BY file_name
