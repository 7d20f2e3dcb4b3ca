-- uses: logger_files, judged_lines
SELECT f.system_folder, count(DISTINCT file_path) AS file_count,
       count(*) FILTER (line_no IS NULL) AS files_without_data,
       count(line_no) FILTER (reason IS NULL) AS accepted_rows, count(reason) AS rejected_rows,
       count(line_no) FILTER (reason IS NULL AND system_id IS DISTINCT FROM f.folder_id) AS misfiled_rows
FROM logger_files AS f LEFT JOIN judged_lines USING (file_path)
GROUP BY ALL
