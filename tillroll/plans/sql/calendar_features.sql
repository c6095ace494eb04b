-- Lines with year, month, day and weekday (1 = Sunday) recomputed from the parsed date.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT member_number, d AS purchase_date, item_description,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
FROM p
