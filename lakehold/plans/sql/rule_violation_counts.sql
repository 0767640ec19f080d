SELECT r.reason, r.rule_order,
       CAST((SELECT count(*) FROM labelled WHERE list_contains(dq_failures, r.reason)) AS BIGINT)
           AS violations
FROM (VALUES ('invalid_total_amount', 1), ('invalid_passenger_count', 2),
             ('null_pickup_datetime', 3), ('null_dropoff_datetime', 4),
             ('invalid_trip_duration', 5), ('trip_duration_too_long', 6)) AS r(reason, rule_order)
