-- Repeat-weighted pair counts within each visit.
WITH p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases WHERE item_description IS NOT NULL),
c AS (SELECT member_number, d, item, count(*) AS c FROM p GROUP BY 1, 2, 3),
pr AS (SELECT a.item AS ia, b.item AS ib,
              CASE WHEN a.item = b.item THEN a.c * (a.c - 1) // 2 ELSE a.c * b.c END AS w
       FROM c a JOIN c b ON a.member_number IS NOT DISTINCT FROM b.member_number
                        AND a.d IS NOT DISTINCT FROM b.d AND a.item <= b.item)
SELECT ia || ',' || ib AS item_pair, CAST(sum(w) AS BIGINT) AS n FROM pr GROUP BY ia, ib HAVING sum(w) > 0
