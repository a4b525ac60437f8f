SELECT value_date, swap_id, tenor, value, median(value::DECIMAL(19, 13)) OVER w AS local_median,
       ((value - local_median) * 10000)::DECIMAL(20, 9) AS gap_bps
FROM swap_quotes
WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY value_date, swap_id ORDER BY tenor
             ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER w >= 3 AND abs(gap_bps) > 15
