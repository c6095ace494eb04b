-- Lines per season and item.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season, item_description AS item, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1, 2
