WITH c AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month FROM users
), m AS (
    SELECT c.cohort_month, b.user_id,
           CAST(date_diff('month', c.cohort_month, date_trunc('month', b.booked_at)::DATE) AS INTEGER) AS month_offset
    FROM bookings b JOIN c ON c.user_id = b.user_id
)
SELECT m.cohort_month, m.month_offset, count(DISTINCT m.user_id) AS active_riders,
       (SELECT count(*) FROM c WHERE c.cohort_month = m.cohort_month) AS cohort_size
FROM m WHERE m.month_offset >= 0
GROUP BY 1, 2
