WITH priced AS (
    SELECT * FROM swap_quotes WHERE value IS NOT NULL
), calendar AS (
    SELECT swap_id, tenor,
           last_day(unnest(generate_series(date_trunc('month', min(value_date)),
                                           (SELECT max(value_date) FROM priced),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM priced
    GROUP BY swap_id, tenor
)
SELECT c.*, value_date AS quote_date, value, (month_end - value_date)::INTEGER AS age_days
FROM calendar c
ASOF JOIN priced p ON c.swap_id = p.swap_id AND c.tenor = p.tenor AND month_end >= value_date
