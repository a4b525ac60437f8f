-- Uses: priced_benefits
WITH monthly AS (
    SELECT table_code, month, sum(benefit) AS due, sum(benefit * price) AS value
    FROM priced_benefits
    GROUP BY table_code, month
), years AS (
    SELECT table_code, unnest(generate_series(0, max(month) // 12))::INTEGER AS year
    FROM monthly
    GROUP BY table_code
)
SELECT table_code, year, coalesce(sum(due) FILTER (month // 12 = year), 0) AS benefit,
       coalesce(sum(value) FILTER (month >= 12 * year), 0)
       / (SELECT price FROM curve_points JOIN home_curve USING (projection_id)
          WHERE month = 12 * year AND price > 0) AS opening_reserve
FROM years JOIN monthly USING (table_code)
GROUP BY table_code, year
