WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(body) AS body
    FROM api_requests WHERE method = 'POST' AND path = '/api/waitlist' GROUP BY request_id
), f AS (
    SELECT request_id, ts, user_id,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.scheduleID') END AS s,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.journeyDate') END AS d
    FROM r
), g AS (
    SELECT request_id, ts, user_id,
           CASE WHEN regexp_full_match(trim(s), '-?[0-9]+') THEN try_cast(trim(s) AS BIGINT) END AS schedule_id,
           CASE WHEN regexp_full_match(trim(d), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(d) AS DATE) END AS journey_date
    FROM f
), v AS (
    SELECT g.*, (user_id IS NOT NULL AND schedule_id IS NOT NULL AND journey_date IS NOT NULL) AS valid,
           EXISTS (SELECT 1 FROM waitlist w WHERE w.user_id = g.user_id AND w.schedule_id = g.schedule_id
                   AND w.journey_date = g.journey_date AND lower(rtrim(w.status)) = 'waiting') AS waiting
    FROM g
), o AS (
    SELECT v.*, row_number() OVER (PARTITION BY user_id, schedule_id, journey_date, valid
                                   ORDER BY ts, request_id) AS rn
    FROM v
), j AS (
    SELECT o.*, CASE WHEN NOT valid THEN 'invalid'
                     WHEN NOT waiting AND rn = 1 THEN 'joined'
                     ELSE 'already_waiting' END AS outcome
    FROM o
), p AS (
    SELECT request_id, row_number() OVER (PARTITION BY schedule_id, journey_date ORDER BY ts, request_id) AS k
    FROM j WHERE outcome = 'joined'
)
SELECT j.request_id, j.user_id, j.schedule_id, j.journey_date, j.outcome,
       CAST(CASE WHEN j.outcome = 'joined' THEN
            (SELECT count(*) FROM waitlist w WHERE w.schedule_id = j.schedule_id
             AND w.journey_date = j.journey_date AND lower(rtrim(w.status)) = 'waiting') + p.k END AS INTEGER) AS position
FROM j LEFT JOIN p ON p.request_id = j.request_id
