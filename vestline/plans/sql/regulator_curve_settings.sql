-- Uses: sheet_columns
SELECT * FROM sheet_columns
