SELECT report_id, split_mode, report
FROM (SELECT *, try_cast(report_json AS JSON) AS report FROM sweep_reports)
WHERE json_type(report) = 'OBJECT'
