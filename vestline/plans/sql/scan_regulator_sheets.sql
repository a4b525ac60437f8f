-- Uses: cells
SELECT file_id, line_no, field_no, region, if(line_no = 3, 'Id', nullif(label, '')) AS label, cell
FROM cells
WHERE line_no >= 3
