WITH r AS (
    SELECT request_id, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/holds/([0-9]+)$', 1) AS BIGINT) AS hold_id
    FROM api_requests
    WHERE method = 'DELETE' AND regexp_full_match(path, '/api/holds/[0-9]+')
    GROUP BY request_id
)
SELECT r.request_id, r.hold_id,
       CASE WHEN h.user_id IS NOT NULL AND h.user_id = r.actor THEN 'released' ELSE 'not_found' END AS outcome
FROM r LEFT JOIN seat_holds h ON h.hold_id = r.hold_id
