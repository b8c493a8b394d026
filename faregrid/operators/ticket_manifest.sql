SELECT b.booking_id,
       coalesce(b.ref_code, 'BK-2026-' || lpad(CAST(b.booking_id AS VARCHAR),
                CAST(greatest(6, length(CAST(b.booking_id AS VARCHAR))) AS INTEGER), '0')) AS ref,
       CASE r.origin WHEN 'Dhaka' THEN 'DHK' WHEN 'Chittagong' THEN 'CTG' WHEN 'Khulna' THEN 'KHL'
            WHEN 'Sylhet' THEN 'SYL' WHEN 'Rajshahi' THEN 'RJS' WHEN 'Rangpur' THEN 'RNG'
            WHEN 'Barishal' THEN 'BRS' WHEN 'Mymensingh' THEN 'MYM' WHEN 'Comilla' THEN 'CML'
            WHEN 'Cox''s Bazar' THEN 'CXB' WHEN 'Dinajpur' THEN 'DNJ' WHEN 'Bogura' THEN 'BGU'
            WHEN 'Panchagarh' THEN 'PCG' ELSE upper(substring(r.origin, 1, 3)) END AS origin_code,
       CASE r.destination WHEN 'Dhaka' THEN 'DHK' WHEN 'Chittagong' THEN 'CTG' WHEN 'Khulna' THEN 'KHL'
            WHEN 'Sylhet' THEN 'SYL' WHEN 'Rajshahi' THEN 'RJS' WHEN 'Rangpur' THEN 'RNG'
            WHEN 'Barishal' THEN 'BRS' WHEN 'Mymensingh' THEN 'MYM' WHEN 'Comilla' THEN 'CML'
            WHEN 'Cox''s Bazar' THEN 'CXB' WHEN 'Dinajpur' THEN 'DNJ' WHEN 'Bogura' THEN 'BGU'
            WHEN 'Panchagarh' THEN 'PCG' ELSE upper(substring(r.destination, 1, 3)) END AS destination_code,
       coalesce(strftime(s.departure_time, '%H:%M'), '--:--') AS dep_time,
       coalesce(strftime(s.arrival_time, '%H:%M'), '--:--') AS arr_time,
       CAST(day(b.journey_date) AS VARCHAR) || ' ' || strftime(b.journey_date, '%b %Y') AS journey_text,
       b.seat_number,
       CASE WHEN v.type = 'train' THEN '1st Class' ELSE 'Economy' END AS class_label,
       '৳ ' || rtrim(rtrim(format('{:,.2f}', b.total_fare), '0'), '.') AS fare_text,
       trim(u.first_name || ' ' || u.last_name) AS passenger_name
FROM bookings b
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
JOIN users u ON u.user_id = b.user_id
