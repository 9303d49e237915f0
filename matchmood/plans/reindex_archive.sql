WITH /*include:restored*/, typed AS (
    SELECT file, line_no, TRY_CAST(v.TweetID AS BIGINT) AS TweetID, v.StatusCreatedAt, v.Tweet, v.Source,
       TRY_CAST(v.UserID AS BIGINT) AS UserID, v.UserScreenName, v.UserName,
       TRY_CAST(v.UserFriendsCount AS INT) AS UserFriendsCount,
       TRY_CAST(v.UserFavouritesCount AS INT) AS UserFavouritesCount,
       TRY_CAST(v.UserFollowersCount AS INT) AS UserFollowersCount,
       TRY_CAST(v.UserFollowersRatio AS FLOAT) AS UserFollowersRatio,
       TRY_CAST(v.UserTweetCount AS INT) AS UserTweetCount, v.UserLang, v.UserLocation, v.UserTimeZone,
       v.isRetweeted, v.SentimentAnalyzed, v.UserSupports
FROM parsed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY TweetID ORDER BY StatusCreatedAt DESC, file DESC, line_no DESC) AS rn
    FROM typed WHERE TweetID IS NOT NULL
)
SELECT TweetID, json_object(
        'UserTweetCount', UserTweetCount,
        'UserFavouritesCount', UserFavouritesCount,
        'UserFriendsCount', UserFriendsCount,
        'UserSupports', UserSupports,
        'Source', Source,
        'TweetID', TweetID,
        'SentimentAnalyzed', SentimentAnalyzed,
        'isRetweeted', isRetweeted,
        'UserLocation', UserLocation,
        'UserID', UserID,
        'UserFollowersRatio', CASE WHEN isfinite(UserFollowersRatio) THEN json(UserFollowersRatio::VARCHAR) END,
        'UserFollowersCount', UserFollowersCount,
        'Tweet', Tweet,
        'UserScreenName', UserScreenName,
        'UserTimeZone', UserTimeZone,
        'UserLang', UserLang,
        'StatusCreatedAt', StatusCreatedAt,
        'UserName', UserName)::VARCHAR AS doc
FROM ranked WHERE rn = 1
