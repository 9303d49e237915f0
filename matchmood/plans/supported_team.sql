WITH /*include:distinct_posts*/, /*include:matched*/, /*include:alias_counts*/, /*include:labels*/, /*include:support*/
SELECT id, match_id, label, margin::INT AS margin, supports FROM support
