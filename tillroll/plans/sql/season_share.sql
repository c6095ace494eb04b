-- Lines and percentage of all lines per season.
WITH p AS (SELECT CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases), s AS (SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season, count(*) AS n FROM p GROUP BY 1)
SELECT season, CAST(n AS BIGINT) AS n, round(100.0 * n / sum(n) OVER (), 1) AS pct FROM s
