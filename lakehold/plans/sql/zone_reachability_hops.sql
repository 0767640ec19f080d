-- Breadth-first search from zone 161 over the directed edges of passing trips.
, edges AS (
    SELECT DISTINCT pulocationid AS src, dolocationid AS dst
    FROM labelled
    WHERE dq_status = 'PASS' AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
walk AS (
    WITH RECURSIVE w(zone, hops) AS (
        SELECT CAST(161 AS BIGINT), 0
        UNION
        SELECT e.dst, w.hops + 1
        FROM w JOIN edges e ON e.src = w.zone
        WHERE w.hops < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges))
    )
    SELECT zone, min(hops) AS hops FROM w GROUP BY zone
)
SELECT zone, CAST(hops AS INTEGER) AS hops FROM walk
