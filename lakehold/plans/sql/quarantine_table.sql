SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
       array_to_string(dq_failures, ',') AS dq_failures, dq_status
FROM labelled
WHERE dq_status = 'FAIL'
