WITH texts AS (
    SELECT created AS text FROM src_tickets UNION SELECT updated FROM src_tickets
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']) AS p
    FROM texts
    WHERE text NOT LIKE '0000%'
), instants AS (
    SELECT text, try_cast(p.day AS DATE) + to_seconds(
        ('0' || p.h)::INT * 3600 + ('0' || p.m)::INT * 60 + ('0' || p.s)::INT
        - (p.sign || '0' || p.zone_h)::INT * 3600 - (p.sign || '0' || p.zone_m)::INT * 60
    ) AS instant
    FROM parts
)
SELECT t.*, c.instant AS created_at, u.instant AS updated_at
FROM src_tickets t
LEFT JOIN instants c ON c.text = t.created
LEFT JOIN instants u ON u.text = t.updated
