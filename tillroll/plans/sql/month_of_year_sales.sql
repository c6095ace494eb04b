-- Non-null items per month number of the parsed date.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d FROM purchases)
SELECT CAST(month(d) AS INTEGER) AS month, CAST(count(item_description) AS BIGINT) AS total_transactions
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
