-- Lines with an unpadded year-month label of the parsed date ('' for a null date).
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT member_number, purchase_date, item_description, year, month, day, day_of_week,
       CASE WHEN d IS NULL THEN '' ELSE CAST(year(d) AS VARCHAR) || '-' || CAST(month(d) AS VARCHAR) END AS year_month
FROM p
