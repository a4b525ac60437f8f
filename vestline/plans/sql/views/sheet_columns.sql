-- Every named sheet column with its decoded code and settings.
-- Uses: cells
WITH gathered AS (
    SELECT file_id, field_no, region,
           regexp_extract(max(cell) FILTER (line_no = 3),
                          '^([^_]+)_([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})_(.*)$',
                          ['prefix', 'day', 'rest']) AS code,
           max(number) FILTER (line_no = 4) AS coupon_freq,
           max(number) FILTER (line_no = 5) AS llp,
           max(number) FILTER (line_no = 6) AS convergence,
           max(number) FILTER (line_no = 7) AS ufr,
           max(number) FILTER (line_no = 8) AS alpha,
           max(number) FILTER (line_no = 9) AS cra,
           max(number) FILTER (line_no = 10) AS va,
           count(number) FILTER (line_no BETWEEN 11 AND 160) AS n_spots,
           count(number) FILTER (
               line_no = 8 AND label = 'alpha'
               OR line_no BETWEEN 11 AND 160 AND label = (line_no - 10)::VARCHAR) AS n_labelled
    FROM cells
    GROUP BY file_id, field_no, region
), dated AS (
    SELECT *, try_strptime(code.day, '%d_%m_%Y')::DATE AS value_date FROM gathered
)
SELECT file_id, field_no, region,
       if(value_date IS NULL, NULL, 'EIOPA_' || code.prefix) AS swap_id, value_date,
       if(value_date IS NULL, NULL, code.rest) AS parameters,
       coupon_freq, llp, convergence, ufr, alpha, cra, va, n_spots,
       value_date IS NOT NULL AND n_labelled = 151 AS complete
FROM dated
