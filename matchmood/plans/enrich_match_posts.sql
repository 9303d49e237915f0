WITH /*include:enriched*/
SELECT TweetID, StatusCreatedAt, Tweet, Source, UserID, UserScreenName, UserName, UserFriendsCount,
       UserFavouritesCount, UserFollowersCount, UserFollowersRatio, UserTweetCount, UserLang, UserLocation,
       UserTimeZone, isRetweeted, SentimentAnalyzed, UserSupports, match
FROM enriched
