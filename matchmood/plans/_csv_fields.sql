csv AS (
    SELECT file, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM labelled_csv WHERE line_no <> 1 AND line <> ''
), csv_parsed AS (
    SELECT file, line_no,
           CASE WHEN len(fields[1]) >= 2 AND starts_with(fields[1], '"') AND ends_with(fields[1], '"')
                THEN replace(fields[1][2:-2], '""', '"') ELSE fields[1] END AS text,
           CASE WHEN len(fields) < 2 THEN NULL
                WHEN len(fields[2]) >= 2 AND starts_with(fields[2], '"') AND ends_with(fields[2], '"')
                THEN replace(fields[2][2:-2], '""', '"') ELSE fields[2] END AS nature,
           len(fields) AS n_fields
    FROM csv
), csv_labelled AS (
    SELECT *, CASE lower(trim(nature)) WHEN 'positive' THEN 2 WHEN 'negative' THEN 0 END AS label FROM csv_parsed
)
