-- Every ordered pair of different items.
WITH i AS (SELECT DISTINCT item_description AS item FROM purchases WHERE item_description IS NOT NULL)
SELECT a.item AS item_a, b.item AS item_b FROM i a, i b WHERE a.item <> b.item
