feed_valid AS (
    SELECT record_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM post_feed
), feed AS (
    SELECT record_id, received_at, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS payload FROM feed_valid
), feed_kind AS (
    SELECT *, payload IS NOT NULL AS is_object,
           coalesce(list_contains(json_keys(payload), 'delete'), false) AS is_delete
    FROM feed
), feed_typed AS (
    SELECT record_id, received_at, payload, is_object, is_delete,
           CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(payload, '$.created_at') = 'VARCHAR'
                THEN json_extract_string(payload, '$.created_at') END AS created_text,
           CASE WHEN json_type(payload, '$.text') = 'VARCHAR' THEN json_extract_string(payload, '$.text') END AS text,
           CASE WHEN json_type(payload, '$.source') = 'VARCHAR' THEN json_extract_string(payload, '$.source') END AS source,
           CASE WHEN json_type(payload, '$.lang') = 'VARCHAR' THEN json_extract_string(payload, '$.lang') END AS lang,
           CASE WHEN json_type(payload, '$.retweet_count') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(payload, '$.retweet_count') AS INT) END AS retweet_count,
           CASE WHEN json_type(payload, '$.user') = 'OBJECT' THEN struct_pack(
               id := CASE WHEN json_type(payload, '$.user.id') IN ('UBIGINT', 'BIGINT')
                          THEN TRY_CAST(json_extract_string(payload, '$.user.id') AS BIGINT) END,
               screen_name := CASE WHEN json_type(payload, '$.user.screen_name') = 'VARCHAR'
                                   THEN json_extract_string(payload, '$.user.screen_name') END,
               name := CASE WHEN json_type(payload, '$.user.name') = 'VARCHAR'
                            THEN json_extract_string(payload, '$.user.name') END,
               friends_count := CASE WHEN json_type(payload, '$.user.friends_count') IN ('UBIGINT', 'BIGINT')
                                     THEN TRY_CAST(json_extract_string(payload, '$.user.friends_count') AS INT) END,
               favourites_count := CASE WHEN json_type(payload, '$.user.favourites_count') IN ('UBIGINT', 'BIGINT')
                                        THEN TRY_CAST(json_extract_string(payload, '$.user.favourites_count') AS INT) END,
               followers_count := CASE WHEN json_type(payload, '$.user.followers_count') IN ('UBIGINT', 'BIGINT')
                                       THEN TRY_CAST(json_extract_string(payload, '$.user.followers_count') AS INT) END,
               statuses_count := CASE WHEN json_type(payload, '$.user.statuses_count') IN ('UBIGINT', 'BIGINT')
                                      THEN TRY_CAST(json_extract_string(payload, '$.user.statuses_count') AS INT) END,
               lang := CASE WHEN json_type(payload, '$.user.lang') = 'VARCHAR'
                            THEN json_extract_string(payload, '$.user.lang') END,
               location := CASE WHEN json_type(payload, '$.user.location') = 'VARCHAR'
                                THEN json_extract_string(payload, '$.user.location') END,
               time_zone := CASE WHEN json_type(payload, '$.user.time_zone') = 'VARCHAR'
                                 THEN json_extract_string(payload, '$.user.time_zone') END) END AS "user"
    FROM feed_kind
), feed_posts AS (
    SELECT record_id, id, received_at, text, source, lang, retweet_count, "user",
           try_strptime(created_text, '%a %b %d %H:%M:%S +0000 %Y') AS created_at
    FROM feed_typed
    WHERE is_object AND NOT is_delete AND id IS NOT NULL AND "user" IS NOT NULL
      AND regexp_full_match(created_text,
          '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
      AND strftime(try_strptime(created_text, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = left(created_text, 3)
), feed_deletes AS (
    SELECT TRY_CAST(json_extract_string(payload, '$.delete.status.id') AS BIGINT) AS id
    FROM feed_kind WHERE is_delete
)
