-- Monthly line counts of the ten best-selling items.
WITH top AS (SELECT item_description AS item FROM purchases WHERE item_description IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, item LIMIT 10),
p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT p.item_description AS item,
       CASE WHEN d IS NULL THEN '' ELSE CAST(year(d) AS VARCHAR) || '-' || CAST(month(d) AS VARCHAR) END AS year_month,
       CAST(count(*) AS BIGINT) AS total_sales
FROM p JOIN top ON p.item_description = top.item GROUP BY 1, 2
