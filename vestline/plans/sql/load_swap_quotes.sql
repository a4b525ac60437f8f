-- Uses: merged_quotes
SELECT * FROM merged_quotes
