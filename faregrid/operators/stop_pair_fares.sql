SELECT b.route_id, b.stop_order AS board_order, d.stop_order AS drop_order,
       b.stop_name AS board_stop, d.stop_name AS drop_stop,
       CAST(d.fare_from_origin - b.fare_from_origin AS DECIMAL(11,2)) AS fare,
       CAST(d.minutes_from_origin - b.minutes_from_origin AS INTEGER) AS minutes
FROM route_stops b
JOIN route_stops d ON d.route_id = b.route_id AND d.stop_order > b.stop_order
WHERE b.is_pickup_point AND d.is_drop_point
