-- How typed fields may be written.
SELECT ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *' AS a_date,
       ' *[+-]?[0-9]+ *' AS an_integer,
       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS a_number
