-- Bookings whose payments differ from what is owed.
WITH owed AS (
    SELECT booking_id, status, CASE WHEN lower(rtrim(status)) = 'cancelled' THEN 0
                                    ELSE coalesce(total_fare, 0) END AS expected
    FROM bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY status NULLS FIRST, expected) = 1
), paid AS (
    SELECT booking_id, coalesce(sum(amount), 0) AS paid FROM payments
    WHERE lower(rtrim(status)) = 'paid' GROUP BY booking_id
), both_sides AS (
    SELECT coalesce(o.booking_id, p.booking_id) AS booking_id, o.status AS booking_status,
           CAST(coalesce(o.expected, 0) AS DECIMAL(20,2)) AS expected,
           CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid
    FROM owed o FULL JOIN paid p ON o.booking_id IS NOT DISTINCT FROM p.booking_id
)
SELECT *, CAST(paid - expected AS DECIMAL(20,2)) AS difference FROM both_sides WHERE paid <> expected
