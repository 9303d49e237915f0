WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:polarity*/
SELECT id, pos, neg, neutral FROM flags
