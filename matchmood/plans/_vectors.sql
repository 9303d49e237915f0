vparts AS (
    SELECT file, line_no, line, strpos(line, ',') AS comma FROM vector_lines
), vsplit AS (
    SELECT file, line_no,
           CASE WHEN comma > 0 THEN line[1:comma - 1] END AS label_text,
           CASE WHEN comma > 0 THEN trim(line[comma + 1:], ' ') END AS rest
    FROM vparts
), vlists AS (
    SELECT file, line_no, label_text,
           CASE WHEN rest = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rest, ' +') END AS parts
    FROM vsplit WHERE rest IS NOT NULL
), vectors AS (
    SELECT file, line_no, label_text::INT AS label, list_transform(parts, lambda x: x::DOUBLE) AS features
    FROM vlists
    WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INT) IS NOT NULL
      AND len(parts) > 0
      AND len(list_filter(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = len(parts)
)
