, passing AS (
    SELECT year(pickup_datetime)::INTEGER AS pickup_year, month(pickup_datetime)::INTEGER AS pickup_month,
           s.borough AS first, e.borough AS last, total_amount
    FROM labelled LEFT JOIN taxi_zones s ON s.zone_id = pulocationid
                  LEFT JOIN taxi_zones e ON e.zone_id = dolocationid
    WHERE dq_status = 'PASS'
),
ends AS (
    SELECT pickup_year, pickup_month, first AS borough, 1 AS started, 0 AS ended,
           (first IS NOT DISTINCT FROM last)::INTEGER AS within, total_amount FROM passing
    UNION ALL SELECT pickup_year, pickup_month, last, 0, 1, 0, 0 FROM passing
)
SELECT pickup_year, pickup_month, borough, sum(started)::BIGINT AS trips_started,
       sum(ended)::BIGINT AS trips_ended, sum(within)::BIGINT AS trips_within,
       coalesce(sum(total_amount), 0) AS total_amount
FROM ends GROUP BY ALL
