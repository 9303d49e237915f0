WITH /*include:restored*/
SELECT file, line_no, TRY_CAST(v.TweetID AS BIGINT) AS TweetID, v.StatusCreatedAt, v.Tweet, v.Source,
       TRY_CAST(v.UserID AS BIGINT) AS UserID, v.UserScreenName, v.UserName,
       TRY_CAST(v.UserFriendsCount AS INT) AS UserFriendsCount,
       TRY_CAST(v.UserFavouritesCount AS INT) AS UserFavouritesCount,
       TRY_CAST(v.UserFollowersCount AS INT) AS UserFollowersCount,
       TRY_CAST(v.UserFollowersRatio AS FLOAT) AS UserFollowersRatio,
       TRY_CAST(v.UserTweetCount AS INT) AS UserTweetCount, v.UserLang, v.UserLocation, v.UserTimeZone,
       v.isRetweeted, v.SentimentAnalyzed, v.UserSupports
FROM parsed
