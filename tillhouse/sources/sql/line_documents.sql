-- The non-blank lines of finished files; doc is null unless the line is a JSON object.
docs AS (
    SELECT *,
        try_cast(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})(\D|$)', 1) AS DATE) AS dt,
        CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM catalog_lines
    WHERE ends_with(file_path, '.jsonl') AND trim(raw_line, ' ') <> ''
)
