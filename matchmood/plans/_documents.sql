docs AS (
    SELECT match, TweetID, json_object(
        'TweetID', TweetID, 'StatusCreatedAt', StatusCreatedAt, 'Tweet', Tweet, 'Source', Source,
        'UserID', UserID, 'UserScreenName', UserScreenName, 'UserName', UserName,
        'UserFriendsCount', UserFriendsCount, 'UserFavouritesCount', UserFavouritesCount,
        'UserFollowersCount', UserFollowersCount,
        'UserFollowersRatio', CASE WHEN isfinite(UserFollowersRatio) THEN json(UserFollowersRatio::VARCHAR) END,
        'UserTweetCount', UserTweetCount, 'UserLang', UserLang, 'UserLocation', UserLocation,
        'UserTimeZone', UserTimeZone, 'isRetweeted', isRetweeted, 'SentimentAnalyzed', SentimentAnalyzed,
        'UserSupports', UserSupports)::VARCHAR AS doc
    FROM enriched
)
