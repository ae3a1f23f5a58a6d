WITH staged AS (SELECT * EXCLUDE (row_no) FROM staged_kpis),
loaded AS (SELECT source_file AS file_name, * EXCLUDE (source_file) FROM warehouse_kpis),
unmatched AS ((FROM staged EXCEPT ALL FROM loaded) UNION ALL (FROM loaded EXCEPT ALL FROM staged))
SELECT file_name,
    (SELECT count(*) FROM staged s WHERE s.file_name = f.file_name) AS staged_rows,
    (SELECT count(*) FROM loaded l WHERE l.file_name = f.file_name) AS loaded_rows,
    CASE
        WHEN file_name NOT IN (SELECT file_name FROM loaded) THEN 'pending'
        WHEN file_name NOT IN (SELECT file_name FROM staged) THEN 'left_stage'
        WHEN file_name IN (SELECT file_name FROM unmatched) THEN 'differs'
        ELSE 'loaded'
    END AS status
FROM (SELECT file_name FROM staged UNION SELECT file_name FROM loaded) f
