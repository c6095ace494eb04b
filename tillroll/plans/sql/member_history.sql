-- Every non-null item line per member, sorted.
SELECT member_number,
       coalesce(list_sort(list(item_description) FILTER (WHERE item_description IS NOT NULL)), CAST([] AS VARCHAR[])) AS items
FROM purchases GROUP BY member_number
