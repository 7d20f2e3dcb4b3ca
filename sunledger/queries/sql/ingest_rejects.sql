-- uses: judged_lines
SELECT file_path, line_no, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
