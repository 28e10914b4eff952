-- The stored orders that pass the holiday season filter.
SELECT * FROM {{booked_orders}}
WHERE business_date BETWEEN DATE '2024-12-01' AND DATE '2025-01-31'
  AND region IN ('North', 'East', 'West')
  AND category IN ('Gadgets', 'Kitchen', 'Home & Garden', 'Kids'' Toys')
