SELECT * FROM report_of('merged_history')
