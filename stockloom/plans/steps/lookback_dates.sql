SELECT report_ts, report_date - 1 AS date_1d, report_date - 7 AS date_7d FROM reports
