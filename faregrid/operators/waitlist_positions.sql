-- Queue positions as correlated counts over each queue.
SELECT w.waitlist_id, w.user_id, w.schedule_id, w.journey_date, w.status,
       (SELECT count(*) FROM waitlist x
        WHERE x.schedule_id = w.schedule_id AND x.journey_date = w.journey_date
          AND lower(rtrim(x.status)) = 'waiting' AND x.waitlist_id <= w.waitlist_id) AS position,
       (SELECT count(*) + 1 FROM waitlist x
        WHERE x.schedule_id = w.schedule_id AND x.journey_date = w.journey_date
          AND lower(rtrim(x.status)) = 'waiting') AS next_position
FROM waitlist w
