-- uses: captured_entries
SELECT server_name, log_pos, topic FROM captured_entries
