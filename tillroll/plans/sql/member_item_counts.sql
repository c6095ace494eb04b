SELECT member_number, item_description AS item, count(*) AS n
FROM purchases WHERE item_description IS NOT NULL GROUP BY ALL
