-- Tokens of each distinct item: lowercase, split at single white-space characters, trailing empty tokens dropped.
WITH i AS (SELECT DISTINCT item_description AS item FROM purchases WHERE item_description IS NOT NULL),
s AS (SELECT item, regexp_replace(lower(item), '[ \t\n\x0B\f\r]+$', '') AS body FROM i)
SELECT item,
       CASE WHEN body = '' AND item <> '' THEN CAST([] AS VARCHAR[])
            ELSE string_split_regex(body, '[ \t\n\x0B\f\r]') END AS tokens
FROM s
