-- The ten most and ten least frequent member itemsets.
WITH RECURSIVE v AS (SELECT member_number, row_number() OVER () AS bid FROM (SELECT DISTINCT member_number FROM purchases)),
b AS (SELECT DISTINCT v.bid, q.item_description AS item FROM purchases q
      JOIN v ON q.member_number IS NOT DISTINCT FROM v.member_number WHERE q.item_description IS NOT NULL),
nb AS (SELECT count(*) AS n FROM v),
mc AS (SELECT ceil(CAST(0.01 AS DOUBLE) * n) AS m FROM nb),
t(bid, items) AS (
  SELECT bid, [item] FROM b
  WHERE item IN (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT m FROM mc))
  UNION ALL
  SELECT t.bid, list_append(t.items, b.item) FROM t JOIN b ON t.bid = b.bid AND b.item > t.items[-1]
  WHERE list_append(t.items, b.item) IN (
    SELECT list_append(t2.items, b2.item) FROM t t2 JOIN b b2 ON t2.bid = b2.bid AND b2.item > t2.items[-1]
    GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc))
),
fi AS (SELECT items, CAST(count(*) AS BIGINT) AS freq FROM t GROUP BY items),
lab AS (SELECT array_to_string(items, ',') AS itemset, freq FROM fi),
hi AS (SELECT 'high' AS priority, CAST(row_number() OVER (ORDER BY freq DESC, itemset) AS INTEGER) AS rank, itemset, freq
       FROM lab QUALIFY rank <= 10),
lo AS (SELECT 'low' AS priority, CAST(row_number() OVER (ORDER BY freq ASC, itemset) AS INTEGER) AS rank, itemset, freq
       FROM lab QUALIFY rank <= 10)
SELECT * FROM hi UNION ALL SELECT * FROM lo
