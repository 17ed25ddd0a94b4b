-- follow_pairs
SELECT f_login AS login, u_login AS followed_login FROM follow_csv WHERE f_login IS NOT NULL AND f_login <> '' AND u_login IS NOT NULL AND u_login <> ''
