-- Non-null items without a taxonomy entry, with their line counts.
SELECT item_description AS item, CAST(count(*) AS BIGINT) AS n FROM purchases
WHERE item_description IS NOT NULL
  AND item_description NOT IN (SELECT item_description FROM item_taxonomy WHERE item_description IS NOT NULL)
GROUP BY 1 ORDER BY n DESC, item
