SELECT file_name,
    count(*) FILTER (
        is_header AND strlen(line_text) = length(line_text) AND lower(line_text) =
            'tactic_id,client_id,campaign_id,campaign_name,deployment_date,channel,creative_id,segment,'
            || 'offer_type,response_flag,response_date,conversion_flag,conversion_date,revenue'
    ) > 0 AS header_ok,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND width <> 14) AS wrong_width_lines,
    count(*) FILTER (is_data AND width = 14 AND NOT has_valid_values) AS bad_value_lines,
    count(*) FILTER (is_data AND width = 14 AND has_valid_values) AS good_lines
FROM {{parsed_lines}}
GROUP BY file_name
