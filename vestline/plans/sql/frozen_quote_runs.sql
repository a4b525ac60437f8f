WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY swap_id, tenor ORDER BY value_date)
              - row_number() OVER (PARTITION BY swap_id, tenor, value ORDER BY value_date) AS island
    FROM swap_quotes
)
SELECT swap_id, tenor, min(value_date) AS first_date, max(value_date) AS last_date,
       count(*) AS n_quotes, value
FROM islands
WHERE value IS NOT NULL
GROUP BY swap_id, tenor, value, island
HAVING count(*) >= 5
