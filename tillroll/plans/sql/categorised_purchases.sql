-- Every line with its first-match taxonomy category.
WITH t AS (SELECT item_description AS tax_item, arg_min(category, category_rank) AS category FROM item_taxonomy GROUP BY item_description)
SELECT p.member_number, p.purchase_date, p.item_description, p.year, p.month, p.day, p.day_of_week,
       coalesce(t.category, 'Other') AS category
FROM purchases p LEFT JOIN t ON p.item_description = t.tax_item
