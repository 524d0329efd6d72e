SELECT *
FROM timesheets
QUALIFY 1 = row_number() OVER (
    PARTITION BY timesheet_id
    ORDER BY received_at DESC, employee_id DESC NULLS LAST, date DESC NULLS LAST,
             checkin DESC NULLS LAST, checkout DESC NULLS LAST
)
