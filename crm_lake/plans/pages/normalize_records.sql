SELECT * EXCLUDE (is_kept) FROM shaped_records
