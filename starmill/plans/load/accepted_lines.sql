SELECT source, file_name, fields FROM split_lines ANTI JOIN load_rejected_lines USING (source, file_name, line_no)
