, events AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM silver
    UNION ALL SELECT dropoff_datetime, -1 FROM silver
),
levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS trips, lead(moment) OVER (ORDER BY moment) AS until
    FROM events GROUP BY moment
),
spans AS (
    SELECT moment, until, trips, unnest(generate_series(
               date_trunc('hour', moment), date_trunc('hour', until - INTERVAL 1 microsecond),
               INTERVAL 1 hour)) AS hour_start
    FROM levels WHERE trips > 0
)
SELECT hour_start, max(trips)::BIGINT AS peak_trips,
       sum(trips * date_diff('microsecond', greatest(moment, hour_start),
                             least(until, hour_start + INTERVAL 1 hour))) / 3.6e9 AS mean_trips
FROM spans GROUP BY hour_start
