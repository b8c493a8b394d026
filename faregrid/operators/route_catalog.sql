SELECT route_id, origin, destination, distance_km AS distance, distance_km, is_active,
       CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS status,
       base_fare, estimated_duration
FROM routes
ORDER BY route_id DESC
