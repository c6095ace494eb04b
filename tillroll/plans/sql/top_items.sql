-- The ten non-null items with the most lines.
SELECT item_description AS item, CAST(count(*) AS BIGINT) AS n FROM purchases
WHERE item_description IS NOT NULL GROUP BY 1 ORDER BY n DESC, item LIMIT 10
