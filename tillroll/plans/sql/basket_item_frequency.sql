-- The twenty items found in the most visits.
WITH p AS (SELECT DISTINCT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases WHERE item_description IS NOT NULL)
SELECT item, CAST(count(*) AS BIGINT) AS n_baskets FROM p GROUP BY item ORDER BY n_baskets DESC, item LIMIT 20
