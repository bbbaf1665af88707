-- The typed rows of the CSV export.
SELECT unnest(deployment) FROM {{parsed_lines}} WHERE is_data
