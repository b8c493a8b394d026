WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/transfer/cancel/([0-9]+)$', 1) AS BIGINT) AS listing_id
    FROM api_requests
    WHERE method = 'DELETE' AND regexp_full_match(path, '/api/transfer/cancel/[0-9]+')
    GROUP BY request_id
), h AS (
    SELECT r.*, l.listing_id AS known, l.booking_id, l.status, b.status AS bstatus,
           coalesce(l.seller_id = r.actor, false) AS mine
    FROM r
    LEFT JOIN ticket_listings l ON l.listing_id = r.listing_id
    LEFT JOIN bookings b ON b.booking_id = l.booking_id
), e AS (
    SELECT h.*, row_number() OVER (PARTITION BY listing_id, mine ORDER BY ts, request_id) AS rn FROM h
), o AS (
    SELECT e.*, CASE WHEN NOT mine THEN 'not_found'
                     WHEN rn = 1 AND lower(rtrim(status)) = 'open' THEN 'cancelled'
                     ELSE 'not_open' END AS outcome
    FROM e
)
SELECT request_id, listing_id, outcome, CASE WHEN known IS NOT NULL THEN booking_id END AS booking_id,
       CASE WHEN outcome = 'cancelled' THEN
            CASE WHEN lower(rtrim(bstatus)) = 'listed' THEN 'confirmed' ELSE bstatus END END AS booking_status_after
FROM o
