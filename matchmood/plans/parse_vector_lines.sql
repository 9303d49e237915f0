WITH /*include:vectors*/
SELECT file, line_no, label, features FROM vectors
