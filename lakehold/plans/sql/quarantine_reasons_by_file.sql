SELECT table_name, reason,
       CAST(list_position(['invalid_total_amount', 'invalid_passenger_count',
                           'null_pickup_datetime', 'null_dropoff_datetime',
                           'invalid_trip_duration', 'trip_duration_too_long'], reason) AS INTEGER)
           AS rule_order,
       CAST(count(*) AS BIGINT) AS violations
FROM (SELECT table_name, unnest(dq_failures) AS reason FROM labelled)
GROUP BY table_name, reason
