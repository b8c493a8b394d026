WITH fleet AS (
    SELECT vehicle_id, total_seats, row_number() OVER (ORDER BY vehicle_id) - 1 AS pos
    FROM vehicles WHERE is_active
), n AS (SELECT count(*) AS n FROM fleet),
r AS (
    SELECT r.route_id, f.vehicle_id, f.total_seats
    FROM routes r CROSS JOIN n JOIN fleet f ON n.n > 0 AND f.pos = r.route_id % n.n
    WHERE r.is_active
), base AS (
    SELECT route_id, CAST(sum(fare) * 100 AS BIGINT) AS cents, count(*) AS trips
    FROM schedules WHERE fare > 0 GROUP BY route_id
), slots AS (
    SELECT * FROM (VALUES (7, 1, 1), (14, 1, 1), (22, 9, 10)) t(hour, num, den)
), c AS (
    SELECT r.route_id, r.vehicle_id, r.total_seats, d.day, s.hour,
           DATE '2026-03-15' + CAST(d.day AS INTEGER) AS journey_date,
           CASE WHEN b.trips > 0 THEN floor((b.cents * s.num + 500 * s.den * b.trips) / (1000.0 * s.den * b.trips)) * 10
                ELSE CASE WHEN s.num = 9 THEN 450 ELSE 500 END END AS fare
    FROM r
    CROSS JOIN range(1, 15) d(day)
    CROSS JOIN slots s
    LEFT JOIN base b ON b.route_id = r.route_id
)
SELECT c.route_id, c.vehicle_id,
       CAST(c.journey_date AS TIMESTAMP) + to_hours(c.hour) AS departure_time,
       CAST(c.journey_date AS TIMESTAMP) + to_hours(c.hour) + to_minutes(360) AS arrival_time,
       c.journey_date, CAST(c.fare AS DECIMAL(10,2)) AS fare, c.total_seats AS available_seats,
       'scheduled' AS status
FROM c
WHERE NOT EXISTS (
    SELECT 1 FROM schedules s
    WHERE s.route_id = c.route_id AND s.journey_date = c.journey_date
      AND hour(s.departure_time) = c.hour AND lower(rtrim(s.status)) <> 'cancelled')
