-- Lines per category.
WITH t AS (SELECT item_description AS tax_item, arg_min(category, category_rank) AS category FROM item_taxonomy GROUP BY item_description)
SELECT coalesce(t.category, 'Other') AS category, CAST(count(*) AS BIGINT) AS n
FROM purchases p LEFT JOIN t ON p.item_description = t.tax_item
GROUP BY 1
