-- Lines with a null in any column once the date is parsed.
WITH p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS purchase_date, item_description, year, month, day, day_of_week FROM purchases)
SELECT * FROM p
WHERE member_number IS NULL OR purchase_date IS NULL OR item_description IS NULL OR year IS NULL
   OR month IS NULL OR day IS NULL OR day_of_week IS NULL
