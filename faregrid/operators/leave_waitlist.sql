WITH r AS (
    SELECT request_id, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/waitlist/([0-9]+)$', 1) AS BIGINT) AS waitlist_id
    FROM api_requests
    WHERE method = 'DELETE' AND regexp_full_match(path, '/api/waitlist/[0-9]+')
    GROUP BY request_id
)
SELECT r.request_id, r.waitlist_id,
       CASE WHEN w.user_id IS NOT NULL AND w.user_id = r.actor THEN 'cancelled' ELSE 'not_found' END AS outcome
FROM r LEFT JOIN waitlist w ON w.waitlist_id = r.waitlist_id
