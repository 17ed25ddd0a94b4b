-- following_lists_job
WITH
p AS (SELECT f_login AS login, u_login AS f FROM follow_csv WHERE f_login IS NOT NULL AND f_login <> '' AND u_login IS NOT NULL AND u_login <> '')
SELECT login, list_sort(list(DISTINCT f)) AS following FROM p GROUP BY 1
