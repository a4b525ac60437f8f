-- The data lines of the contract files, typed.
-- Uses: spellings
WITH split AS (
    SELECT file_id, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS shaped,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM contract_lines
    WHERE line_no > 1
), typed AS (
    SELECT file_id, line_no,
           try_cast(if(f[1] SIMILAR TO an_integer, f[1], NULL) AS BIGINT) AS contract_no,
           try_cast(if(f[2] SIMILAR TO a_date, trim(f[2]), NULL) AS DATE) AS value_date,
           try_cast(if(f[3] SIMILAR TO a_date, trim(f[3]), NULL) AS DATE) AS birth_date,
           f[4] AS sex,
           try_cast(if(f[5] SIMILAR TO a_number, f[5], NULL) AS DECIMAL(9, 4)) AS vesting_age,
           try_cast(if(f[6] SIMILAR TO a_number, f[6], NULL) AS DECIMAL(20, 6)) AS guarantee,
           try_cast(if(f[7] SIMILAR TO an_integer, f[7], NULL) AS INTEGER) AS pay_period,
           f[8] AS table_code
    FROM split, spellings
    WHERE shaped
      AND [x IS NULL FOR x IN f] = [
          contract_no IS NULL, value_date IS NULL, birth_date IS NULL, sex IS NULL,
          vesting_age IS NULL, guarantee IS NULL, pay_period IS NULL, table_code IS NULL]
)
SELECT file_id, line_no, typed.line_no IS NOT NULL AS well_formed,
       contract_no, value_date, birth_date, sex, vesting_age, guarantee, pay_period, table_code
FROM split LEFT JOIN typed USING (file_id, line_no)
