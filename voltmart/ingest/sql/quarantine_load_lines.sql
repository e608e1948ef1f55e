-- uses: judged_load_lines
SELECT file_name, line_no, line_text, reason, column_name FROM judged_load_lines WHERE reason IS NOT NULL
