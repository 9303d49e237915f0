WITH /*include:enriched*/, /*include:documents*/
SELECT match, TweetID, doc FROM docs
