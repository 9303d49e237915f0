CASE
    WHEN "user".followers_count IS NULL OR "user".friends_count IS NULL THEN NULL
    WHEN "user".friends_count = 0 AND "user".followers_count > 0 THEN 'Infinity'::FLOAT
    WHEN "user".friends_count = 0 AND "user".followers_count < 0 THEN '-Infinity'::FLOAT
    WHEN "user".friends_count = 0 THEN 'NaN'::FLOAT
    ELSE ("user".followers_count::FLOAT / "user".friends_count::FLOAT)::FLOAT
END
