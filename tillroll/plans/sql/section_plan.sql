-- The shelf plan, one row per listed item.
SELECT section, unnest(items) AS item FROM shelf_sections
