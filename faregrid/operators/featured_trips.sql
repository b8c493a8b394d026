-- Featured trips: a fixed list of city pairs, each searched on the
-- default day as one request, answered with the trip-search rules.
WITH f(request_id, o, d, dt) AS (
    VALUES (0, 'Mahipur', 'Hatikbari', DATE '2026-03-15'),
           (1, 'Mahipur', 'Mahinagar', DATE '2026-03-15'),
           (2, 'Mahipur', 'Rupatola', DATE '2026-03-15'),
           (3, 'Mahipur', 'Ujangonj', DATE '2026-03-15'),
           (4, 'Hatikbari', 'Mahipur', DATE '2026-03-15')
), seg AS (
    SELECT route_id, lower(rtrim(origin)) AS ok, lower(rtrim(destination)) AS dk,
           origin AS bs, destination AS ds, 'direct' AS mt, 0 AS bo, 0 AS dor,
           NULL::INTEGER AS bm, NULL::INTEGER AS dm, NULL::DECIMAL(10,2) AS sf
    FROM routes
    UNION ALL
    SELECT b.route_id, lower(rtrim(b.stop_name)), lower(rtrim(d.stop_name)),
           b.stop_name, d.stop_name, 'via_stop', b.stop_order, d.stop_order,
           b.minutes_from_origin, d.minutes_from_origin,
           d.fare_from_origin - b.fare_from_origin
    FROM route_stops b
    JOIN route_stops d ON b.route_id = d.route_id AND d.stop_order > b.stop_order
    WHERE b.is_pickup_point AND d.is_drop_point
), trips AS (
    SELECT s.*, v.type AS vehicle_type
    FROM schedules s JOIN vehicles v ON s.vehicle_id = v.vehicle_id
    WHERE lower(rtrim(s.status)) = 'scheduled' AND v.is_active
), m AS (
    SELECT f.request_id, t.schedule_id, seg.mt AS match_type,
           seg.bs AS boarding_stop, seg.ds AS dropping_stop,
           CASE WHEN seg.mt = 'direct' THEN t.departure_time
                ELSE t.departure_time + to_minutes(seg.bm) END AS boarding_time,
           CASE WHEN seg.mt = 'direct' THEN t.arrival_time
                ELSE t.departure_time + to_minutes(seg.dm) END AS dropping_time,
           t.journey_date,
           CAST(CASE WHEN seg.mt = 'direct' THEN t.fare ELSE seg.sf END AS DECIMAL(10,2)) AS fare,
           t.available_seats, t.vehicle_type,
           coalesce(seg.bm, 0) AS offset_minutes,
           row_number() OVER (
               PARTITION BY f.request_id, t.schedule_id, seg.bs, seg.ds
               ORDER BY CASE WHEN seg.mt = 'direct' THEN 0 ELSE 1 END, seg.bo, seg.dor) AS rn
    FROM f
    JOIN seg ON seg.ok = lower(rtrim(f.o)) AND seg.dk = lower(rtrim(f.d))
    JOIN trips t ON t.route_id = seg.route_id AND (f.dt IS NULL OR t.journey_date = f.dt)
    WHERE f.o IS NOT NULL AND f.d IS NOT NULL
)
SELECT CAST(request_id AS INTEGER) AS pair_index, schedule_id, match_type, boarding_stop,
       dropping_stop, boarding_time, dropping_time, fare, available_seats, vehicle_type
FROM m WHERE rn = 1
