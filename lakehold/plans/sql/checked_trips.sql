SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
       dq_failures, dq_status
FROM labelled
