SELECT user_id, event_id, ts, event_type, value
FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY event_id DESC, ts DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST
) = 1
