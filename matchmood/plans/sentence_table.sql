WITH /*include:distinct_posts*/, /*include:sentences*/
SELECT id, sentence_no, array_to_string(tokens, ' ') AS sentence, len(tokens) AS n_tokens FROM sentences
