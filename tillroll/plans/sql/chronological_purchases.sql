-- All lines (the order is by exported year and month, nulls first).
SELECT * FROM purchases ORDER BY year NULLS FIRST, month NULLS FIRST
