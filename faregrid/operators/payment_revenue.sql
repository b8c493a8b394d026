-- Paid and refunded amounts per payment day.
SELECT CAST(paid_at AS DATE) AS payment_date,
       CAST(coalesce(sum(amount) FILTER (lower(rtrim(status)) = 'paid'), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(amount) FILTER (lower(rtrim(status)) = 'refunded'), 0) AS DECIMAL(20,2)) AS refunded,
       count(*) FILTER (lower(rtrim(status)) = 'paid') AS payments_counted
FROM payments WHERE paid_at IS NOT NULL GROUP BY 1
