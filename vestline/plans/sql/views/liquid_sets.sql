-- The calibration quotes of every set that has some.
SELECT value_date, swap_id, list(tenor ORDER BY tenor) AS tenors,
       list(value ORDER BY tenor) AS rates
FROM swap_quotes
WHERE tenor IN (2, 3, 5, 10) AND value IS NOT NULL
GROUP BY value_date, swap_id
