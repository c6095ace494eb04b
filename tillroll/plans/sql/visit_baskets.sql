-- Distinct non-null items per (member, parsed date), sorted.
WITH p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases)
SELECT member_number, d AS purchase_date,
       coalesce(list_sort(list(DISTINCT item) FILTER (WHERE item IS NOT NULL)), CAST([] AS VARCHAR[])) AS items
FROM p GROUP BY member_number, d
