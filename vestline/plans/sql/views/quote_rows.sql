-- The data lines of the quote files, typed.
-- Uses: spellings
WITH split AS (
    SELECT file_id, arrived_at, line_no,
           regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);){3}') AS shaped,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ';', '("([^"]|"")*"|[^";]*);', 1)] AS f
    FROM quote_lines
    WHERE line_no > 1
), typed AS (
    SELECT split.*,
           if(regexp_full_match(f[1], a_date), try_cast(trim(f[1]) AS DATE), NULL) AS d,
           if(regexp_full_match(f[3], a_number), try_cast(f[3] AS DECIMAL(18, 12)), NULL) AS p,
           shaped AND (f[1] IS NULL) = (d IS NULL) AND (f[3] IS NULL) = (p IS NULL) AS well_formed
    FROM split, spellings
)
SELECT file_id, arrived_at, line_no, well_formed,
       if(well_formed, d, NULL) AS value_date,
       if(well_formed, f[2], NULL) AS identifier,
       if(well_formed, p, NULL) AS px_last,
       nullif(regexp_extract(identifier, '[A-Z]+'), '') AS swap_id,
       try_cast(regexp_extract(identifier, '[0-9]+') AS INTEGER) AS tenor
FROM typed
