/*include:matched*/, /*include:alias_counts*/, /*include:labels*/, /*include:support*/,
enriched AS (
    SELECT dp.id AS TweetID,
           strftime(dp.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '+0000' AS StatusCreatedAt,
           dp.text AS Tweet,
           coalesce(/*include:client_case*/, 'Others') AS Source,
           dp."user".id AS UserID, dp."user".screen_name AS UserScreenName, dp."user".name AS UserName,
           dp."user".friends_count AS UserFriendsCount, dp."user".favourites_count AS UserFavouritesCount,
           dp."user".followers_count AS UserFollowersCount,
           /*include:ratio*/ AS UserFollowersRatio,
           dp."user".statuses_count AS UserTweetCount,
           coalesce((SELECT /*include:language_case*/ FROM (SELECT dp."user".lang AS code)), 'Others') AS UserLang,
           coalesce(dp."user".location, 'N.A.') AS UserLocation,
           coalesce(dp."user".time_zone, 'N.A.') AS UserTimeZone,
           CASE WHEN starts_with(dp.text, 'RT') THEN 'Yes' ELSE 'No' END AS isRetweeted,
           s.label AS SentimentAnalyzed, s.supports AS UserSupports,
           s.team1 || 'vs' || s.team2 AS match,
           s.match_id, s.team1, s.team2, dp.created_at
    FROM support s JOIN dp USING (id)
)
