SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, event_type, count(*) AS n_events,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late,
    coalesce(sum(watch_seconds) FILTER (isfinite(watch_seconds) AND watch_seconds >= 0), 0) AS watch_seconds
FROM unique_events WHERE event_time IS NOT NULL GROUP BY 1, 2
