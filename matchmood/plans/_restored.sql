marked AS (
    SELECT file, line_no, line,
           CASE WHEN starts_with(line, 'Map(UserTweetCount -> ') THEN line_no END AS start
    FROM archive_lines
), owned AS (
    SELECT *, max(start) OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec FROM marked
), records AS (
    SELECT file, rec AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record
    FROM owned WHERE rec IS NOT NULL GROUP BY file, rec
), parsed AS (
    SELECT file, line_no, regexp_extract(record, '(?s)^Map\(UserTweetCount -> (?P<UserTweetCount>.*?), UserFavouritesCount -> (?P<UserFavouritesCount>.*?), UserFriendsCount -> (?P<UserFriendsCount>.*?), UserSupports -> (?P<UserSupports>.*?), Source -> (?P<Source>.*?), TweetID -> (?P<TweetID>.*?), SentimentAnalyzed -> (?P<SentimentAnalyzed>.*?), isRetweeted -> (?P<isRetweeted>.*?), UserLocation -> (?P<UserLocation>.*?), UserID -> (?P<UserID>.*?), UserFollowersRatio -> (?P<UserFollowersRatio>.*?), UserFollowersCount -> (?P<UserFollowersCount>.*?), Tweet -> (?P<Tweet>.*?), UserScreenName -> (?P<UserScreenName>.*?), UserTimeZone -> (?P<UserTimeZone>.*?), UserLang -> (?P<UserLang>.*?), StatusCreatedAt -> (?P<StatusCreatedAt>.*?), UserName -> (?P<UserName>.*?)\)\z', ['UserTweetCount', 'UserFavouritesCount', 'UserFriendsCount', 'UserSupports', 'Source', 'TweetID', 'SentimentAnalyzed', 'isRetweeted', 'UserLocation', 'UserID', 'UserFollowersRatio', 'UserFollowersCount', 'Tweet', 'UserScreenName', 'UserTimeZone', 'UserLang', 'StatusCreatedAt', 'UserName']) AS v
    FROM records WHERE regexp_matches(record, '(?s)^Map\(UserTweetCount -> (?P<UserTweetCount>.*?), UserFavouritesCount -> (?P<UserFavouritesCount>.*?), UserFriendsCount -> (?P<UserFriendsCount>.*?), UserSupports -> (?P<UserSupports>.*?), Source -> (?P<Source>.*?), TweetID -> (?P<TweetID>.*?), SentimentAnalyzed -> (?P<SentimentAnalyzed>.*?), isRetweeted -> (?P<isRetweeted>.*?), UserLocation -> (?P<UserLocation>.*?), UserID -> (?P<UserID>.*?), UserFollowersRatio -> (?P<UserFollowersRatio>.*?), UserFollowersCount -> (?P<UserFollowersCount>.*?), Tweet -> (?P<Tweet>.*?), UserScreenName -> (?P<UserScreenName>.*?), UserTimeZone -> (?P<UserTimeZone>.*?), UserLang -> (?P<UserLang>.*?), StatusCreatedAt -> (?P<StatusCreatedAt>.*?), UserName -> (?P<UserName>.*?)\)\z')
)
