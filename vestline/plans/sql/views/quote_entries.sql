-- The stored and delivered values of each quote, each beside the one before.
-- Uses: delivered_quotes
SELECT *, row_number() OVER w AS position, lag(value) OVER w AS value_before
FROM (SELECT * FROM swap_quotes UNION ALL BY NAME SELECT * FROM delivered_quotes)
WINDOW w AS (PARTITION BY value_date, swap_id, tenor ORDER BY file_id NULLS FIRST)
