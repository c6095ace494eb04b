-- Lines per season and category.
WITH t AS (SELECT item_description AS tax_item, arg_min(category, category_rank) AS category FROM item_taxonomy GROUP BY item_description), p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season, coalesce(t.category, 'Other') AS category, CAST(count(*) AS BIGINT) AS n
FROM p LEFT JOIN t ON p.item_description = t.tax_item
GROUP BY 1, 2
