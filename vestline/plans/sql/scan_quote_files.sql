-- Uses: quote_rows
SELECT file_id, line_no, well_formed, value_date, identifier, px_last FROM quote_rows
