WITH t AS (
    SELECT s.schedule_id, v.type AS vehicle_type, s.available_seats,
           CAST(floor((date_diff('microsecond', s.departure_time, s.arrival_time) + 30000000)
                      / 60000000.0) AS BIGINT) AS duration_minutes
    FROM schedules s JOIN vehicles v ON v.vehicle_id = s.vehicle_id
)
SELECT schedule_id, vehicle_type, available_seats,
       CASE WHEN available_seats = 0 THEN 'sold_out'
            WHEN available_seats BETWEEN 1 AND 5 THEN 'low'
            ELSE 'available' END AS band,
       duration_minutes,
       CASE WHEN duration_minutes >= 60
            THEN CAST(duration_minutes // 60 AS VARCHAR) || 'h ' || CAST(duration_minutes % 60 AS VARCHAR) || 'm'
            ELSE CAST(duration_minutes AS VARCHAR) || 'm' END AS duration_text
FROM t
