SELECT vehicle_id, vehicle_name, type, type AS vehicle_type, total_seats, amenities, is_active,
       CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS status,
       registration_number, class
FROM vehicles
ORDER BY vehicle_id DESC
