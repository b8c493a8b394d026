WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(body) AS body,
           try_cast(regexp_extract(any_value(path), '^/api/bookings/([0-9]+)/review$', 1) AS BIGINT) AS booking_id
    FROM api_requests
    WHERE method = 'POST' AND regexp_full_match(path, '/api/bookings/[0-9]+/review')
    GROUP BY request_id
), f AS (
    SELECT r.*,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.rating') END AS rt,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.tags') END AS tg
    FROM r
), g AS (
    SELECT f.*, try_cast(trim(rt) AS DOUBLE) AS rd,
           coalesce(array_to_string(CAST(tg AS VARCHAR[]), ','), '') AS tags
    FROM f
), h AS (
    SELECT g.request_id, g.ts, g.user_id, g.booking_id, g.tags,
           CASE WHEN rd IS NOT NULL AND rd = floor(rd) AND rd BETWEEN 1 AND 5 THEN CAST(rd AS INTEGER) END AS rating,
           b.user_id AS owner, b.status, b.journey_date, b.rating AS rated
    FROM g LEFT JOIN bookings b ON b.booking_id = g.booking_id
), s AS (
    SELECT h.*, CASE WHEN rating IS NULL THEN 'invalid_rating'
                     WHEN owner IS NULL OR user_id IS NULL OR owner <> user_id THEN 'not_found'
                     WHEN lower(rtrim(status)) <> 'confirmed' THEN 'not_confirmed'
                     WHEN journey_date > CAST(ts AS DATE) THEN 'not_travelled'
                     WHEN rated IS NOT NULL THEN 'already_reviewed' END AS reason
    FROM h
), e AS (
    SELECT s.*, row_number() OVER (PARTITION BY booking_id, reason IS NULL ORDER BY ts, request_id) AS rn FROM s
), o AS (
    SELECT e.*, CASE WHEN reason IS NOT NULL THEN reason WHEN rn = 1 THEN 'reviewed' ELSE 'already_reviewed' END AS outcome
    FROM e
)
SELECT request_id, booking_id, outcome,
       CASE WHEN outcome = 'reviewed' THEN rating END AS rating,
       CASE WHEN outcome = 'reviewed' THEN tags END AS tags
FROM o
