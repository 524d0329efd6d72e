"""Parse raw CSV files line by line so that malformed lines can be identified and quarantined.

Spark's CSV reader does not report line numbers, and it accepts values that must be rejected here,
such as padded IDs or dates with a time component. Lines are therefore read as text and validated
against a layout.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shiftcost import schemas
from shiftcost.functions.dates import parse_date
from shiftcost.functions.punches import is_punch
from shiftcost.operators.columns import evaluate_once
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.tables import existing

# A field cannot contain commas or quotes, but may be enclosed in one pair of quotes.
_CSV_FIELD_PATTERN = '(?:"[^",]*+"|[^",]*+)'
_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"

QUARANTINE = schemas.columns(schemas.FILE_LINES, reason=schemas.STRING)


@dataclass(frozen=True)
class FieldType:
    """Parsing and validation rules for a field. ``parse`` returns null for invalid values.

    An invalid value causes the line to be rejected, with ``expected`` in the rejection reason. If
    ``expected`` is None, the value becomes null instead.
    """

    data_type: DataType
    parse: Callable[[Column], Column]
    expected: str | None


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("bigint"))


NUMBER = FieldType(schemas.BIGINT, _parse_number, "a number of 1 to 18 digits")
PUNCH = FieldType(
    schemas.STRING, lambda text: F.when(is_punch(text), text), "a 24-hour H:M:S time"
)
DATE = FieldType(schemas.DATE, parse_date, "a real yyyy-MM-dd date")
DATE_OR_NULL = FieldType(schemas.DATE, parse_date, None)


@dataclass(frozen=True)
class CsvLayout:
    """Ordered field definitions for one type of CSV file."""

    name: str
    fields: dict[str, FieldType]

    @property
    def schema(self) -> StructType:
        return schemas.columns(
            **{name: field.data_type for name, field in self.fields.items()}
        )


TIMESHEET_LAYOUT = CsvLayout(
    "timesheets",
    dict(
        timesheet_id=NUMBER,
        employee_id=NUMBER,
        date=DATE,
        checkin=PUNCH,
        checkout=PUNCH,
    ),
)
EMPLOYEE_LAYOUT = CsvLayout(
    "employees",
    dict(
        employee_id=NUMBER,
        branch_id=NUMBER,
        salary=NUMBER,
        join_date=DATE_OR_NULL,
        resign_date=DATE_OR_NULL,
    ),
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in the folder as one row per line, with file name and line number."""
    with existing(folder):
        text = spark.read.text(folder)
    return with_line_numbers(with_file_metadata(text), Scratch(spark))


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the source file and block offset to each row of a batch or streaming text source."""
    # Spark returns a URI-encoded name. Escape plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text.select(
        "_metadata.file_path",
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )


def with_line_numbers(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add 1-based line numbers per file, without forcing a whole file through a single task.

    Lines within a block get consecutive IDs, so only a cumulative sum of block sizes is needed.
    """
    lines = scratch.keep(df.withColumn("line_id", F.monotonically_increasing_id()))
    block_keys = ["file_path", "file_block_start"]
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(*block_keys, (running_total - F.col("last_id")).alias("offset"))
    )
    return (
        lines.join(scratch.keep(offsets), block_keys)
        .withColumn("line_no", F.col("line_id") + F.col("offset"))
        .select(*schemas.FILE_LINES.names)
    )


def is_record() -> Column:
    """Return whether a line is a data line (neither the header nor empty). Never null."""
    return (F.col("line_no") != 1) & (F.coalesce("line_text", F.lit("")) != "")


def parse_and_validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line, adding the layout's typed fields, ``accepted`` and ``reason``.

    Values are not trimmed, and empty fields become null. All fields of a rejected line are null.
    """
    text = F.col("line_text")
    num_fields = len(layout.fields)
    is_well_formed = text.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    parts = F.when(is_well_formed, F.split(F.replace(text, F.lit('"')), ","))
    split = evaluate_once(lines.filter(is_record()), parts=parts)

    raw = {
        name: F.get("parts", position) for position, name in enumerate(layout.fields)
    }
    parsed = evaluate_once(
        split, **{n: field.parse(raw[n]) for n, field in layout.fields.items()}
    )
    format_error = F.when(
        F.col("parts").isNull(), f"not {num_fields} comma-separated fields"
    )
    field_errors = (
        F.when(
            (raw[name] != "") & F.col(name).isNull(), f"{name} is not {field.expected}"
        )
        for name, field in layout.fields.items()
        if field.expected
    )
    return parsed.withColumn("reason", F.coalesce(format_error, *field_errors)).select(
        *lines.columns,
        F.col("reason").isNull().alias("accepted"),
        *(
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in layout.fields
        ),
        "reason",
    )
