SELECT file_name, count(*) FILTER (accepted IS NULL) AS skipped_lines,
       count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       min(date) AS first_date, max(date) AS last_date
FROM timesheet_lines
LEFT JOIN ${scan_timesheets_csv} USING (line_id)
GROUP BY file_name
