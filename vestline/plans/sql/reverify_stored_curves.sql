-- Uses: residuals
SELECT projection_id, count(bps) AS n_points, max(abs(bps)) AS max_abs_bps,
       count(*) FILTER (abs(bps) >= 1.2) AS n_breaches,
       CASE WHEN n_breaches > 0 THEN 'FAILED' WHEN n_points > 0 THEN 'PASSED'
            ELSE h.verified_by END AS verified_by
FROM curve_headers h LEFT JOIN residuals ON model_id = projection_id
GROUP BY projection_id, h.verified_by
