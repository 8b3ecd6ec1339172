-- Raw rows per event day carrying each param key.
WITH k AS (
    SELECT event_date, unnest(list_distinct(list_transform(event_params, lambda p: p.key))) AS param_key
    FROM web_events
),
wk AS (
    SELECT event_date, param_key, count(*)::BIGINT AS events_with_key
    FROM k WHERE param_key IS NOT NULL GROUP BY event_date, param_key
),
d AS (SELECT event_date, count(*)::BIGINT AS events FROM web_events GROUP BY event_date)
SELECT wk.event_date, wk.param_key, wk.events_with_key, d.events
FROM wk JOIN d ON d.event_date = wk.event_date
