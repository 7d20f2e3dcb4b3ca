-- uses: logger_files
SELECT file_path, folder_id AS system_id, row_number() OVER (PARTITION BY system_folder ORDER BY file_path) AS file_no,
       strlen(file_text) AS size_bytes
FROM logger_files
