SELECT CAST(count(*) AS BIGINT) AS quarantine_rows FROM labelled WHERE dq_status = 'FAIL'
