WITH /*include:csv_fields*/
SELECT file, line_no, text, nature, label, n_fields FROM csv_labelled
