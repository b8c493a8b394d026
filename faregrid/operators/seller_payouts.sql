-- Price, fee and payout of resold tickets per seller and month.
WITH sold AS (
    SELECT l.seller_id, l.asking_price AS price,
           coalesce(t.platform_fee, CAST(round(l.asking_price * 0.05, 2) AS DECIMAL(10,2))) AS fee, t.seller_receives,
           CAST(date_trunc('month', coalesce(t.completed_at, t.requested_at)) AS DATE) AS payout_month
    FROM ticket_transfers t JOIN ticket_listings l USING (listing_id)
    WHERE lower(rtrim(t.transfer_status)) = 'completed' AND lower(rtrim(t.payment_status)) = 'paid'
      AND NOT coalesce(starts_with(t.payment_ref, 'SWAP:'), false)
)
SELECT seller_id, payout_month, count(*) AS tickets, CAST(sum(price) AS DECIMAL(20,2)) AS price,
       CAST(sum(fee) AS DECIMAL(20,2)) AS fees, CAST(sum(coalesce(seller_receives, price - fee)) AS DECIMAL(20,2)) AS payout
FROM sold GROUP BY ALL
