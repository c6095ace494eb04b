-- Distinct non-null items per member, sorted.
SELECT member_number,
       coalesce(list_sort(list(DISTINCT item_description) FILTER (WHERE item_description IS NOT NULL)), CAST([] AS VARCHAR[])) AS items
FROM purchases GROUP BY member_number
