-- uses: captured_entries
SELECT topic, server_name, log_pos, op, row_key, before_json, after_json FROM captured_entries
