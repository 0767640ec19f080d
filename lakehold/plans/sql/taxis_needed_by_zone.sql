, moves AS (
    SELECT pulocationid AS zone, pickup_datetime AS moment, 1 AS pickup FROM labelled WHERE dq_status = 'PASS'
    UNION ALL
    SELECT dolocationid, dropoff_datetime, 0 FROM labelled WHERE dq_status = 'PASS'
),
balances AS (
    -- At one moment, drop-offs come before pickups.
    SELECT *, moment::DATE AS day, sum(2 * pickup - 1) OVER (
               PARTITION BY zone, moment::DATE ORDER BY moment, pickup ROWS UNBOUNDED PRECEDING) AS short
    FROM moves WHERE zone IS NOT NULL
)
SELECT zone, day, sum(pickup)::BIGINT AS pickups, sum(1 - pickup)::BIGINT AS dropoffs,
       greatest(max(short), 0)::BIGINT AS taxis_needed,
       (greatest(max(short), 0) - sum(2 * pickup - 1))::BIGINT AS taxis_left
FROM balances GROUP BY zone, day
