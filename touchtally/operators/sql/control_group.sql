SELECT client_id, client_segment, total_contacts,
    row_number() OVER (ORDER BY client_segment, total_contacts, sha256('2026-01:' || client_id)) % 20
        = ('0x' || sha256('2026-01')[:8])::BIGINT % 20 AS is_held_out
FROM {{client_engagement}}
WHERE client_id IS NOT NULL
