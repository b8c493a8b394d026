-- Search demand per normalised city pair and day; a search has no result
-- when no direct or via-stop trip matches it (rules as in search_trips).
WITH req AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(body) AS body
    FROM api_requests WHERE path = '/api/schedules/search' GROUP BY request_id
), raw AS (
    SELECT request_id, ts, client,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.origin') END AS o,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.destination') END AS d,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.date') END AS dt
    FROM req
), f AS (
    SELECT request_id, ts, client,
           CASE WHEN trim(o) <> '' THEN o END AS o,
           CASE WHEN trim(d) <> '' THEN d END AS d,
           CASE WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(dt) AS DATE) END AS dt
    FROM raw
), s AS (
    SELECT * FROM f WHERE o IS NOT NULL AND d IS NOT NULL
), seg AS (
    SELECT route_id, lower(rtrim(origin)) AS ok, lower(rtrim(destination)) AS dk FROM routes
    UNION ALL
    SELECT b.route_id, lower(rtrim(b.stop_name)), lower(rtrim(d.stop_name))
    FROM route_stops b
    JOIN route_stops d ON b.route_id = d.route_id AND d.stop_order > b.stop_order
    WHERE b.is_pickup_point AND d.is_drop_point
), trips AS (
    SELECT s.route_id, s.journey_date
    FROM schedules s JOIN vehicles v ON s.vehicle_id = v.vehicle_id
    WHERE lower(rtrim(s.status)) = 'scheduled' AND v.is_active
), hit AS (
    SELECT DISTINCT s.request_id
    FROM s
    JOIN seg ON seg.ok = lower(rtrim(s.o)) AND seg.dk = lower(rtrim(s.d))
    JOIN trips t ON t.route_id = seg.route_id AND (s.dt IS NULL OR t.journey_date = s.dt)
)
SELECT lower(rtrim(s.o)) AS origin_key, lower(rtrim(s.d)) AS destination_key,
       CAST(s.ts AS DATE) AS search_day, count(*) AS searches,
       count(DISTINCT s.client) AS distinct_clients,
       count(*) FILTER (WHERE hit.request_id IS NULL) AS zero_result_searches,
       count(*) FILTER (WHERE s.dt IS NOT NULL) AS dated_searches
FROM s LEFT JOIN hit ON hit.request_id = s.request_id
GROUP BY 1, 2, 3
