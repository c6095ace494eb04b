-- Lines per calendar promotion.
WITH p AS (SELECT CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT CASE WHEN day(d) = 1 THEN '1st Day Special: 5% Off' WHEN month(d) = 12 THEN '15% Christmas Discount' WHEN month(d) = 11 THEN 'Black Friday Deal: 30% Off' WHEN dayofweek(d) + 1 IN (6, 7) THEN 'Weekend Discount: 20%' WHEN dayofweek(d) + 1 = 2 THEN 'Tuesday Special: 5% Off' ELSE 'No Special Discount' END AS promotion, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1
