-- Every delivered line with its role in the file, its width and its typed fields.
WITH split AS (
    SELECT *,
        trim(line_text, ' ') = '' AS is_blank,
        line_no = min(line_no) FILTER (NOT is_blank) OVER (PARTITION BY file_name) AS is_header,
        [
            nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
    FROM deployment_lines
), typed AS (
    SELECT *,
        [if(f SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(f AS DATE), NULL) FOR f IN fields] AS dates,
        [if(f SIMILAR TO '[+-]?\d+', try_cast(f AS INTEGER), NULL) FOR f IN fields] AS flags,
        if(fields[14] SIMILAR TO '[+-]?[\d.]+', try_cast(fields[14] AS DOUBLE), NULL) AS revenue
    FROM split
)
SELECT file_name, line_no, line_text, is_blank, is_header,
    NOT is_blank AND NOT is_header AS is_data,
    len(fields) AS width,
    list_count(list_select(fields, [5, 10, 11, 12, 13, 14]))
        = list_count(list_select(dates, [5, 11, 13])) + list_count([flags[10], flags[12], revenue])
        AS has_valid_values,
    {
        tactic_id: fields[1], client_id: fields[2], campaign_id: fields[3], campaign_name: fields[4],
        deployment_date: dates[5], channel: fields[6], creative_id: fields[7], segment: fields[8],
        offer_type: fields[9], response_flag: flags[10], response_date: dates[11],
        conversion_flag: flags[12], conversion_date: dates[13], revenue: revenue
    } AS deployment
FROM typed
