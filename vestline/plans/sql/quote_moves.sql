WITH moves AS (
    SELECT value_date, swap_id, tenor, lag(value_date) OVER series AS previous_date,
           ((value::DECIMAL(30, 12) - lag(value) OVER series) * 10000)::DECIMAL(20, 8) AS move_bps
    FROM swap_quotes
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY swap_id, tenor ORDER BY value_date)
)
SELECT *, if(count(*) OVER w >= 5, sqrt(avg(pow(move_bps, 2)) OVER w), NULL) AS usual_bps
FROM moves
WHERE previous_date IS NOT NULL
WINDOW w AS (PARTITION BY swap_id, tenor ORDER BY value_date
             ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
