-- Uses: quote_rows
SELECT arrived_at::DATE AS arrival_date, swap_id, count(*) AS n_lines,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (arrived_at::DATE - value_date > 7) AS n_late,
       max(arrived_at::DATE - value_date)::INTEGER AS max_delay_days
FROM quote_rows
GROUP BY arrival_date, swap_id
