-- Number of visits per basket size (distinct non-null items per member and parsed date).
WITH p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases),
v AS (SELECT member_number, d, count(DISTINCT item) AS basket_size FROM p GROUP BY member_number, d)
SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS n_visits FROM v GROUP BY basket_size
