-- Verdict and claims of each login attempt.
WITH rows AS (SELECT DISTINCT ON (seq) * FROM auth_requests WHERE action = 'login' ORDER BY seq),
judged AS (
  SELECT r.seq,
         CASE WHEN r.email IS NULL OR r.email = '' THEN 'Field email is missing.'
              WHEN r.password IS NULL OR r.password = '' THEN 'Field password is missing.'
              WHEN NOT regexp_matches(r.email, '^[^@]+@[^@]+\.[^@]{2,}') THEN 'Invalid email.'
              WHEN a.user_id IS NULL THEN 'Invalid credentials.' END AS message,
         a.user_id, a.forename, a.surname, a.role_id
  FROM rows r LEFT JOIN accounts a ON lower(a.email) = lower(r.email) AND a.credential = r.credential
)
SELECT seq, message IS NULL AS accepted, message,
       CASE WHEN message IS NULL THEN user_id END AS user_id,
       CASE WHEN message IS NULL THEN forename END AS forename,
       CASE WHEN message IS NULL THEN surname END AS surname,
       CASE WHEN message IS NULL THEN [CASE role_id WHEN 1 THEN 'owner' WHEN 2 THEN 'customer' WHEN 3 THEN 'courier' END] END AS roles
FROM judged
