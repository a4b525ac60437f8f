-- Uses: quote_entries
SELECT value_date, swap_id, tenor, (row_number() OVER by_position)::INTEGER AS version, value,
       file_id, lead(file_id) OVER by_position AS replaced_by
FROM quote_entries
WHERE position = 1 OR value IS DISTINCT FROM value_before
WINDOW by_position AS (PARTITION BY value_date, swap_id, tenor ORDER BY position)
