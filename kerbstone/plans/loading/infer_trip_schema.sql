-- uses: csv_column_types
SELECT * FROM csv_column_types
