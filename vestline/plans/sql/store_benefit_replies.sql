-- Uses: usable_benefit_replies
SELECT contract_no, value_date, unnest(payments, recursive := true)
FROM usable_benefit_replies
WHERE value_date = (SELECT max(value_date) FROM benefit_replies)
