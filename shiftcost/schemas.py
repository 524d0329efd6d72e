"""Schemas of the input tables and of the output tables of the two core jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas``, followed by nullable ``fields``."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


SHIFT_RECORDS = columns(
    timesheet_id=BIGINT, employee_id=BIGINT, date=DATE, checkin=STRING, checkout=STRING
)
TIMESHEETS = columns(SHIFT_RECORDS, received_at=TIMESTAMP)

PERSONNEL_VALUES = columns(
    branch_id=BIGINT, salary=BIGINT, join_date=STRING, resign_date=STRING
)
EMPLOYEES = columns(columns(employee_id=BIGINT), PERSONNEL_VALUES)
# The spelling "employe_id" matches the key column in the personnel system's export.
EMPLOYEE_EXPORT = columns(columns(employe_id=BIGINT), PERSONNEL_VALUES)
EMPLOYEE_BATCHES = columns(columns(batch_id=BIGINT), EMPLOYEES)
CHANGE_KEYS = columns(
    change_id=BIGINT, employee_id=BIGINT, effective_date=DATE, is_removal=BOOLEAN
)
EMPLOYEE_CHANGES = columns(CHANGE_KEYS, PERSONNEL_VALUES)
CHANGE_ENTRIES = columns(change_id=BIGINT, entered_at=TIMESTAMP)

FILE_LINES = columns(line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING)
RUN_REQUESTS = columns(request_id=BIGINT, start_date=STRING, end_date=STRING)

_FACT_KEYS = columns(
    timesheet_id=BIGINT,
    employee_id=BIGINT,
    branch_id=BIGINT,
    monthly_salary=BIGINT,
    date=DATE,
)
_FACT_MEASURES = columns(
    checkin=STRING, checkout=STRING, work_duration_secs=DOUBLE, work_hours=DOUBLE
)
FULL_FACT = columns(_FACT_KEYS, _FACT_MEASURES)
DAILY_FACT = columns(_FACT_KEYS, columns(year=INT, month=INT), _FACT_MEASURES)

MONTHLY_REPORT = columns(
    year_month=STRING,
    branch_id=BIGINT,
    salary=BIGINT,
    work_hours=DOUBLE,
    salary_per_hour=DOUBLE,
)
MONTH_TO_DATE_SNAPSHOTS = columns(
    year=INT,
    month=INT,
    branch_id=BIGINT,
    monthly_salary=BIGINT,
    work_hours=DOUBLE,
    salary_per_hour=DOUBLE,
    last_update=DATE,
)
LAST_30_DAYS_SNAPSHOTS = columns(
    date_start=DATE,
    date_end=DATE,
    branch_id=BIGINT,
    monthly_salary=BIGINT,
    l30d_work_hours=DOUBLE,
    l30d_salary_per_hour=DOUBLE,
    last_update=DATE,
)
