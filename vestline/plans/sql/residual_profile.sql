-- Uses: residuals
SELECT month, count(*) AS n_pairs, avg(bps) AS mean_bps, sqrt(avg(pow(bps, 2))) AS rms_bps,
       max(abs(bps)) AS max_abs_bps, count(*) FILTER (abs(bps) >= 1.2) AS n_breaches,
       first(model_id ORDER BY abs(bps) DESC, model_id) AS worst_model_id
FROM residuals
WHERE bps IS NOT NULL
GROUP BY month
