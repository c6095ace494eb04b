-- Lines per item, null included.
SELECT item_description AS item, CAST(count(*) AS BIGINT) AS n FROM purchases GROUP BY 1
ORDER BY n DESC, item ASC NULLS FIRST
