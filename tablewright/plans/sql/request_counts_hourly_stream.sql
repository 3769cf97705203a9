SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id)::BIGINT AS requests
FROM booking_requests GROUP BY 1, 2
