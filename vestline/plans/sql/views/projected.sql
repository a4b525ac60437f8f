-- The projectable rows of a view named chosen, each with the list of its expected benefits.
WITH aged AS (
    SELECT *, date_diff('month', birth_date, value_date)::INTEGER AS age_months,
           trunc(vesting_age)::INTEGER AS z
    FROM chosen JOIN mortality_basis USING (table_code, sex)
    WHERE c > 1 AND birth_date IS NOT NULL AND vesting_age IS NOT NULL
      AND guarantee IS NOT NULL AND pay_period IS NOT NULL
)
SELECT *, [{'month': m::INTEGER, 'benefit': guarantee * if(
               life_contingent,
               exp(-a * m / 12
                   - b * pow(c, age_months / 12 + age_shift) * (pow(c, m / 12) - 1) / ln(c)),
               1)}
           FOR m IN range(greatest(0, 12 * z - age_months), 12 * (z + pay_period) - age_months)
          ] AS payments
FROM aged
