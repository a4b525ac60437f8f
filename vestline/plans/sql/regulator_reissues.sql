-- Uses: sheet_spots
WITH issues AS (
    SELECT *, lag(file_id) OVER w AS previous_file_id, lag(field_no) OVER w AS previous_field_no,
           alpha::DECIMAL(19, 12) - lag(alpha) OVER w AS alpha_change
    FROM sheet_columns
    WHERE complete
    WINDOW w AS (PARTITION BY value_date, swap_id ORDER BY file_id, field_no)
)
SELECT i.file_id, i.field_no, i.value_date, i.swap_id, previous_file_id,
       count(*) FILTER (n.spot_value <> o.spot_value) AS n_changed,
       max(abs(n.spot_value::DECIMAL(30, 12) - o.spot_value) * 10000)::DECIMAL(20, 8)
           AS max_abs_bps,
       alpha_change::DECIMAL(19, 12) AS alpha_change
FROM issues i
JOIN sheet_spots n ON n.file_id = i.file_id AND n.field_no = i.field_no
JOIN sheet_spots o
  ON o.file_id = previous_file_id AND o.field_no = previous_field_no AND o.month = n.month
GROUP BY ALL
