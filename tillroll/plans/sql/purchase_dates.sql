-- Lines with the date parsed strictly as yyyy-MM-dd and the month taken from it.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT member_number, d AS purchase_date, item_description, year,
       CAST(month(d) AS INTEGER) AS month, day, day_of_week
FROM p
