WITH days AS (
    SELECT swap_id, value_date FROM swap_quotes
    UNION SELECT swap_id, value_date FROM curve_headers
    UNION SELECT p.swap_id, value_date
          FROM curve_headers h JOIN curve_pairs p ON h.swap_id = p.regulator_swap_id
), found AS (
    SELECT d.swap_id, d.value_date,
           EXISTS (FROM swap_quotes WHERE swap_id = d.swap_id AND value_date = d.value_date)
               AS has_quotes,
           (SELECT max(projection_id) FROM curve_headers
            WHERE swap_id = d.swap_id AND value_date = d.value_date) AS model_id,
           (SELECT max(projection_id) FROM curve_headers
            WHERE swap_id = p.regulator_swap_id AND value_date = d.value_date) AS regulator_id
    FROM days d JOIN curve_pairs p ON p.swap_id = d.swap_id
    WHERE d.value_date = last_day(d.value_date)
)
SELECT *, CASE WHEN model_id IS NOT NULL AND regulator_id IS NOT NULL THEN 'ready'
               WHEN model_id IS NOT NULL THEN 'awaiting_sheet'
               WHEN has_quotes THEN 'awaiting_build'
               ELSE 'awaiting_quotes' END AS status
FROM found
