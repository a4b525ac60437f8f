-- The annual spots of the complete sheet columns.
-- Uses: sheet_columns
SELECT file_id, field_no, value_date, swap_id, 12 * (line_no - 10) AS month, number AS spot_value
FROM sheet_columns JOIN cells USING (file_id, field_no)
WHERE complete AND line_no BETWEEN 11 AND 160
