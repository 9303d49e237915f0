chars AS (
    SELECT key, unicode(ch) AS cp
    FROM texts, unnest(regexp_extract_all(text, '(?s).')) AS u(ch)
    WHERE text IS NOT NULL
), units AS (
    SELECT key, unnest(CASE WHEN cp < 65536 THEN [cp]
                            ELSE [55296 + (cp - 65536) // 1024, 56320 + (cp - 65536) % 1024] END) AS unit
    FROM chars
), buckets AS (
    SELECT key, unit % 900 AS bucket, count(*) AS tf FROM units GROUP BY key, unit % 900
)
