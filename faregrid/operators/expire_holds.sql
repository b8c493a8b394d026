SELECT hold_id, schedule_id, seat_number, journey_date, user_id,
       CASE WHEN lower(rtrim(status)) = 'active' AND expires_at < TIMESTAMP '2026-03-15 12:00:00'
            THEN 'expired' ELSE status END AS status,
       expires_at
FROM seat_holds
