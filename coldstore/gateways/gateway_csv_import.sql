select * exclude (line_id) from (${valid_export_lines})
