-- Bulk deletions by email: the first deletion of an existing account wins.
WITH rows AS (SELECT DISTINCT ON (seq) seq, email FROM auth_requests WHERE action = 'delete' ORDER BY seq),
firsts AS (
  SELECT lower(email) AS k, MIN(seq) AS first_seq FROM rows WHERE email IS NOT NULL AND email <> '' GROUP BY 1
)
SELECT r.seq, r.email, (a.user_id IS NOT NULL AND r.seq = f.first_seq) AS accepted,
       CASE WHEN a.user_id IS NOT NULL AND r.seq = f.first_seq THEN NULL ELSE 'Unknown user.' END AS message,
       CASE WHEN a.user_id IS NOT NULL AND r.seq = f.first_seq THEN a.user_id END AS user_id
FROM rows r
LEFT JOIN firsts f ON f.k = lower(r.email)
LEFT JOIN accounts a ON lower(a.email) = lower(r.email)
