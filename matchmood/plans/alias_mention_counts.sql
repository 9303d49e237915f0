WITH /*include:distinct_posts*/, /*include:matched*/, /*include:alias_counts*/
SELECT id, match_id, team1_count, team2_count, team1_count - team2_count AS margin FROM mentions
