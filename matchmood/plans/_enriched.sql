/*include:distinct_posts*/, /*include:enriched_from_dp*/
