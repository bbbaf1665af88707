WITH keyed AS (
    SELECT *, struct(client_id) AS client FROM in_period
), days AS (
    -- Grouped by the keys of the join below, which Spark then leaves out for a reader who needs no timeline.
    SELECT client, deployment_date, count(*) AS contacts FROM keyed GROUP BY client, deployment_date
), timelines AS (
    SELECT client, deployment_date,
        day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap,
        sum(contacts) OVER (PARTITION BY client_id ORDER BY day) - contacts AS earlier_contacts,
        {others[30]} AS contacts_last_30d,
        {others[60]} AS contacts_last_60d,
        {others[90]} AS contacts_last_90d
    FROM (SELECT *, client.client_id AS client_id, unix_date(deployment_date) AS day FROM days)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client, deployment_date ORDER BY {same_day_order}) AS place
    FROM keyed
)
SELECT {contact_columns},
    if(place = 1, gap, 0) AS days_since_last_contact,
    earlier_contacts + place AS contact_number,
    contacts_last_30d, contacts_last_60d, contacts_last_90d
FROM numbered LEFT JOIN timelines USING (client, deployment_date)
