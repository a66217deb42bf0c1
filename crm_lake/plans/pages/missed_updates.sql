SELECT * FROM missed_changes
