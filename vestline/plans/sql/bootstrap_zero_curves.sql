WITH RECURSIVE swaps AS (
    SELECT value_date, swap_id, tenor, (value - 0.001)::DOUBLE AS rate
    FROM swap_quotes
    WHERE value IS NOT NULL AND tenor BETWEEN 1 AND 150
), years AS (
    SELECT value_date, swap_id, unnest(generate_series(1, max(tenor)))::INTEGER AS year
    FROM swaps GROUP BY value_date, swap_id
), rates AS MATERIALIZED (
    SELECT y.*, coalesce(a.rate + (b.rate - a.rate) * (year - a.tenor)
                                  / greatest(b.tenor - a.tenor, 1), b.rate) AS r
    FROM years y
    ASOF JOIN swaps b ON y.value_date = b.value_date AND y.swap_id = b.swap_id AND year <= b.tenor
    ASOF LEFT JOIN swaps a
      ON y.value_date = a.value_date AND y.swap_id = a.swap_id AND year >= a.tenor
), stripped AS (
    SELECT DISTINCT value_date, swap_id, 0 AS year, 0::DOUBLE AS earlier, 0::DOUBLE AS factor
    FROM swaps
    UNION ALL
    SELECT value_date, swap_id, rates.year, earlier + factor,
           (1 - r * (earlier + factor)) / nullif(1 + r, 0)
    FROM stripped JOIN rates USING (value_date, swap_id)
    WHERE rates.year = stripped.year + 1
)
SELECT value_date, swap_id, year, factor AS discount_factor FROM stripped WHERE year > 0
