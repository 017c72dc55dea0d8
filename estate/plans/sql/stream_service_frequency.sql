-- Running bill counts per service once every bill has arrived: the batch counts of counted bills.
SELECT service_id, times_used FROM ({{service_frequency}})
