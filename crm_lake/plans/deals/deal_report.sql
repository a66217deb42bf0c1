SELECT * FROM report_of('record_history')
