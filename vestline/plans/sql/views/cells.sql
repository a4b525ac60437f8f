-- Every filled cell of a sheet under a region name, the name's own included.
-- Uses: spellings
WITH fields AS (
    SELECT file_id, line_no, f[2] AS label, unnest(f) AS cell,
           generate_subscripts(f, 1)::INTEGER AS field_no
    FROM (SELECT *, string_split(line, ';') AS f FROM sheet_lines)
)
SELECT c.*, h.cell AS region,
       try_cast(if(c.cell SIMILAR TO a_number, c.cell, NULL) AS DECIMAL(18, 12)) AS number
FROM fields c JOIN fields h USING (file_id, field_no), spellings
WHERE h.line_no = 2 AND h.label = 'Main menu' AND h.cell <> '' AND field_no >= 3 AND c.cell <> ''
