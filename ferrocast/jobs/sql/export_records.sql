-- Each exported line with its fields, which are null if the line is badly quoted.
WITH pieces AS (
    SELECT file_name, line_no,
           ',' || if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line,
           regexp_extract_all(line, ',("([^"]|"")*"|[^",]*)') AS parts
    FROM sheet_export_lines
)
SELECT file_name, line_no,
       CASE WHEN array_to_string(parts, '') = line THEN
            [nullif(if(starts_with(p, ',"'), replace(p[3:-2], '""', '"'), p[2:]), '') FOR p IN parts]
       END AS fields
FROM pieces
