WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS buyer_id, any_value(body) AS body,
           try_cast(regexp_extract(any_value(path), '^/api/transfer/request/([0-9]+)$', 1) AS BIGINT) AS listing_id
    FROM api_requests
    WHERE method = 'POST' AND regexp_full_match(path, '/api/transfer/request/[0-9]+')
    GROUP BY request_id
), f AS (
    SELECT r.*, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.paymentRef') END AS pr FROM r
), h AS (
    SELECT f.request_id, f.ts, f.buyer_id, f.listing_id,
           CASE WHEN trim(pr) <> '' THEN pr END AS payment_ref,
           l.listing_id AS known, l.seller_id, l.status, l.asking_price,
           EXISTS (SELECT 1 FROM ticket_transfers t WHERE t.listing_id = f.listing_id
                   AND t.buyer_id = f.buyer_id
                   AND lower(rtrim(t.transfer_status)) IN ('pending', 'completed')) AS dup
    FROM f LEFT JOIN ticket_listings l ON l.listing_id = f.listing_id
), s AS (
    SELECT h.*,
           CASE WHEN payment_ref IS NULL OR buyer_id IS NULL THEN 'invalid'
                WHEN known IS NULL THEN 'not_found'
                WHEN lower(rtrim(status)) <> 'open' THEN 'not_open' END AS st,
           CASE WHEN buyer_id = seller_id THEN 'own_listing' WHEN dup THEN 'duplicate' END AS lt
    FROM h
), e AS (
    SELECT s.*, row_number() OVER (PARTITION BY listing_id, (st IS NULL AND lt IS NULL)
                                   ORDER BY ts, request_id) AS rn
    FROM s
), win AS (
    SELECT listing_id, ts AS wts, request_id AS wid FROM e WHERE st IS NULL AND lt IS NULL AND rn = 1
), o AS (
    SELECT e.*, CASE WHEN st IS NOT NULL THEN st
                     WHEN win.wid IS NOT NULL AND (e.ts > win.wts OR (e.ts = win.wts AND e.request_id > win.wid)) THEN 'not_open'
                     WHEN lt IS NOT NULL THEN lt
                     ELSE 'bought' END AS outcome
    FROM e LEFT JOIN win ON win.listing_id = e.listing_id
)
SELECT request_id, listing_id, buyer_id, outcome,
       CASE WHEN outcome = 'bought' THEN asking_price END AS price,
       CAST(CASE WHEN outcome = 'bought' THEN round(asking_price * 0.05, 2) END AS DECIMAL(10,2)) AS platform_fee,
       CAST(CASE WHEN outcome = 'bought' THEN asking_price - round(asking_price * 0.05, 2) END AS DECIMAL(10,2)) AS seller_receives
FROM o
