-- Lines per unpadded year-month label and item.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT CASE WHEN d IS NULL THEN '' ELSE CAST(year(d) AS VARCHAR) || '-' || CAST(month(d) AS VARCHAR) END AS year_month,
       item_description AS item, CAST(count(*) AS BIGINT) AS total_sales
FROM p GROUP BY 1, 2
