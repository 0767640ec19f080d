SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount
FROM conformed
