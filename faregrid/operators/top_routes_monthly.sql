WITH c AS (
    SELECT date_trunc('month', b.booked_at)::DATE AS month, s.route_id, count(*) AS bookings
    FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
    WHERE lower(rtrim(b.status)) <> 'cancelled'
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY bookings DESC, route_id) AS INTEGER) AS rank FROM c
)
SELECT month, rank, route_id, bookings FROM r WHERE rank <= 10
