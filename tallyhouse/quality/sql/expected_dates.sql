-- The dates of the reporting period.
SELECT DATE '2025-03-01' + range::INTEGER AS business_date FROM range(31)
