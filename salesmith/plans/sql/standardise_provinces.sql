WITH names(spelling, name) AS (
  VALUES ('ontario', 'Ontario'), ('on', 'Ontario'), ('quebec', 'Quebec'), ('québec', 'Quebec'), ('qc', 'Quebec'),
         ('newfoundland and labrador', 'Newfoundland and Labrador'), ('nl', 'Newfoundland and Labrador'),
         ('newfoundland', 'Newfoundland and Labrador'), ('british columbia', 'British Columbia'), ('bc', 'British Columbia'),
         ('alberta', 'Alberta'), ('ab', 'Alberta'), ('new york', 'New York'), ('ny', 'New York'),
         ('california', 'California'), ('ca', 'California'), ('texas', 'Texas'), ('tx', 'Texas'),
         ('jalisco', 'Jalisco'), ('jal', 'Jalisco'), ('bayern', 'Bayern'), ('bavaria', 'Bayern')
), stored AS (
  SELECT 'customers' AS table_name, customer_id AS row_key, province FROM customers
  UNION ALL SELECT 'sales_team', sales_rep_id, province FROM sales_team
)
SELECT table_name, row_key, province AS old_province, name AS new_province
FROM stored JOIN names ON spelling = nfc_normalize(lower(regexp_replace(province, '^\s+|\s+$', '', 'g')))
WHERE province <> name
