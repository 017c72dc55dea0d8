-- Alerts once every bill has arrived: one per late bill, as the batch report of late arrivals.
{{late_bill_arrivals}}
