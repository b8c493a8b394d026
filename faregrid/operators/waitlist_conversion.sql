SELECT w.schedule_id, w.journey_date, count(*) AS entries,
       count(*) FILTER (WHERE lower(rtrim(w.status)) = 'waiting') AS waiting,
       count(*) FILTER (WHERE lower(rtrim(w.status)) IN ('notified', 'marketplace_notified')) AS notified,
       count(*) FILTER (WHERE lower(rtrim(w.status)) IN ('notified', 'marketplace_notified')
                          AND w.notified_at IS NOT NULL
                          AND EXISTS (SELECT 1 FROM bookings b
                                      WHERE b.schedule_id = w.schedule_id AND b.user_id = w.user_id
                                        AND lower(rtrim(b.status)) <> 'cancelled'
                                        AND b.booked_at >= w.notified_at)) AS converted
FROM waitlist w
GROUP BY 1, 2
