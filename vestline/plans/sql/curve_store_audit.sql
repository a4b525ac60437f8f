WITH counted AS (
    SELECT projection_id, any_value(swap_id) AS swap_id, count(h.projection_id) > 0 AS has_header,
           count(month) AS n_points,
           count(month) FILTER (spot_value IS NULL OR price IS NULL) AS n_null,
           count(*) FILTER (month BETWEEN 0 AND 1800) AS n_monthly,
           count(*) FILTER (month BETWEEN 12 AND 1800 AND month % 12 = 0) AS n_annual
    FROM curve_headers h FULL JOIN curve_points USING (projection_id)
    GROUP BY projection_id
)
SELECT projection_id,
       CASE WHEN NOT has_header THEN 'orphan' WHEN swap_id IS NULL THEN 'unknown'
            WHEN starts_with(swap_id, 'EIOPA_') THEN 'regulator' ELSE 'model' END AS kind,
       n_points, n_null,
       CASE kind WHEN 'model' THEN 1801 - n_monthly WHEN 'regulator' THEN 150 - n_annual END
           AS n_missing,
       projection_id IN (SELECT a.projection_id
                         FROM curve_headers a JOIN curve_headers b USING (value_date, swap_id)
                         WHERE b.projection_id > a.projection_id) AS superseded
FROM counted
