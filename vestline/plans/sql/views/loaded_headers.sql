-- The header of every curve that the sheets deliver, after loading them.
-- Uses: sheet_columns, current_curves, last_id
WITH winners AS (
    SELECT * FROM sheet_columns WHERE complete
    QUALIFY row_number() OVER (PARTITION BY value_date, swap_id
                               ORDER BY file_id DESC, field_no DESC) = 1
)
SELECT coalesce(c.projection_id, (FROM last_id) + count(*) FILTER (c.projection_id IS NULL)
                                 OVER (ORDER BY value_date, swap_id)) AS projection_id,
       value_date, swap_id, w.alpha, parameters AS request_parameters,
       (SELECT max(arrived_at)::DATE FROM sheet_lines WHERE file_id = w.file_id) AS last_updated,
       if(c.projection_id IS NULL, 'PUBLISHED', verified_by) AS verified_by,
       c.projection_id IS NULL AS is_new, file_id, field_no
FROM winners w LEFT JOIN current_curves c USING (value_date, swap_id)
