SELECT * FROM report_of('history_at_snapshot')
