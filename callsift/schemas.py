"""Column names, raw header names and declared types of every dataset the jobs touch.

A usage record is a flat row of 17 fields: a subscriber's account age, voicemail count, minutes,
calls and charge for each of four periods (day, evening, night, international), customer-service
calls and a fraud label.  Raw files name the fields with human headers; the jobs use snake case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV header names, their snake-case names and declared types, in declared layout order.
RAW_LAYOUT: list[tuple[str, str, T.DataType]] = [
    ("Phone Number", "phone_number", T.StringType()),
    ("Account Length", "account_length", T.IntegerType()),
    ("VMail Message", "vmail_message", T.IntegerType()),
    ("Day Mins", "day_mins", T.DoubleType()),
    ("Day Calls", "day_calls", T.IntegerType()),
    ("Day Charge", "day_charge", T.DoubleType()),
    ("Eve Mins", "eve_mins", T.DoubleType()),
    ("Eve Calls", "eve_calls", T.IntegerType()),
    ("Eve Charge", "eve_charge", T.DoubleType()),
    ("Night Mins", "night_mins", T.DoubleType()),
    ("Night Calls", "night_calls", T.IntegerType()),
    ("Night Charge", "night_charge", T.DoubleType()),
    ("Intl Mins", "intl_mins", T.DoubleType()),
    ("Intl Calls", "intl_calls", T.IntegerType()),
    ("Intl Charge", "intl_charge", T.DoubleType()),
    ("CustServ Calls", "custserv_calls", T.IntegerType()),
    ("isFraud", "is_fraud", T.BooleanType()),
]

RAW_HEADERS: list[str] = [h for h, _, _ in RAW_LAYOUT]
HEADER_TO_NAME: dict[str, str] = {h: n for h, n, _ in RAW_LAYOUT}
NAME_TO_HEADER: dict[str, str] = {n: h for h, n, _ in RAW_LAYOUT}

# The 17 data columns of a usage record, normalized names, declared order.
DATA_COLUMNS: list[str] = [n for _, n, _ in RAW_LAYOUT]
DATA_TYPES: dict[str, T.DataType] = {n: t for _, n, t in RAW_LAYOUT}

# The 15 numeric usage measures (everything but the phone text and the label).
NUMERIC_COLUMNS: list[str] = [n for n in DATA_COLUMNS if n not in ("phone_number", "is_fraud")]
MINUTES_COLUMNS = ["day_mins", "eve_mins", "night_mins", "intl_mins"]
CALLS_COLUMNS = ["day_calls", "eve_calls", "night_calls", "intl_calls"]
CHARGE_COLUMNS = ["day_charge", "eve_charge", "night_charge", "intl_charge"]

# A source file is identified by its path and the batch date of its landing folder.
FILE_COLUMNS = ["source_path", "batch_date"]

FLAG_COLUMNS = ["high_frequency", "short_intl_calls", "high_custserv_calls", "high_total_charge"]
RISK_LEVELS = ["Low", "Medium", "High"]

# Scored (processed) row: file identity, the 17 data columns, four flags, total, date, risk.
SCORE_COLUMNS = [
    "high_frequency",
    "short_intl_calls",
    "high_custserv_calls",
    "total_charge",
    "high_total_charge",
    "processing_date",
    "risk_level",
]
PROCESSED_COLUMNS = FILE_COLUMNS + DATA_COLUMNS + SCORE_COLUMNS


def usage_struct() -> T.StructType:
    """Typed raw usage rows: file identity plus the 17 data columns."""
    fields = [T.StructField("source_path", T.StringType()), T.StructField("batch_date", T.DateType())]
    fields += [T.StructField(n, t) for n, t in DATA_TYPES.items()]
    return T.StructType(fields)


def scored_struct(file_column: str = "processed_file") -> T.StructType:
    """Rows of a processed CSV file as the load job reads them."""
    fields = [T.StructField(file_column, T.StringType())]
    fields += [T.StructField(n, t) for n, t in DATA_TYPES.items()]
    fields += [
        T.StructField("high_frequency", T.BooleanType()),
        T.StructField("short_intl_calls", T.BooleanType()),
        T.StructField("high_custserv_calls", T.BooleanType()),
        T.StructField("total_charge", T.DoubleType()),
        T.StructField("high_total_charge", T.BooleanType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("risk_level", T.StringType()),
    ]
    return T.StructType(fields)


def processed_struct() -> T.StructType:
    """Processed rows as written to CSV: the 26 columns of PROCESSED_COLUMNS."""
    scored = scored_struct()
    fields = [T.StructField("source_path", T.StringType()), T.StructField("batch_date", T.DateType())]
    fields += [f for f in scored.fields if f.name != "processed_file"]
    return T.StructType(fields)


# Fact tables: a vertical split of the scored row.  The key column comes first.
DETAILS_COLUMNS = [
    "phone_number",
    "account_length",
    "vmail_message",
    "day_mins",
    "day_charge",
    "eve_mins",
    "eve_charge",
    "night_mins",
    "night_charge",
    "intl_mins",
    "intl_charge",
    "is_fraud",
    "processing_date",
]
ACTIVITY_COLUMNS = [
    "phone_number",
    "day_calls",
    "eve_calls",
    "night_calls",
    "intl_calls",
    "custserv_calls",
    "total_charge",
    "processing_date",
]
FRAUD_ANALYSIS_COLUMNS = [
    "phone_number",
    "processing_date",
    "high_frequency",
    "short_intl_calls",
    "high_custserv_calls",
    "high_total_charge",
    "risk_level",
]

FACT_TABLES = {
    "cdr_details": ("cdr_id", DETAILS_COLUMNS),
    "cdr_activity": ("activity_id", ACTIVITY_COLUMNS),
    "cdr_fraud_analysis": ("fraud_id", FRAUD_ANALYSIS_COLUMNS),
}

# Audit ledgers and the audit report files that feed them.
INGEST_AUDIT_COLUMNS = ["file_name", "records_count", "duplicates_count", "final_count", "processed_date"]
INGEST_REPORT_HEADER = ["CDR_file_name", "records_count", "duplicates_count", "final_count", "Processed_Date"]
LOAD_AUDIT_COLUMNS = ["file_name", "records_count", "processed_date"]

INGEST_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("records_count", T.IntegerType()),
        T.StructField("duplicates_count", T.IntegerType()),
        T.StructField("final_count", T.IntegerType()),
        T.StructField("processed_date", T.DateType()),
    ]
)
LOAD_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("records_count", T.IntegerType()),
        T.StructField("processed_date", T.DateType()),
    ]
)

# Length limits of the target tables.
PHONE_MAX_LENGTH = 50
RISK_MAX_LENGTH = 20
FILE_NAME_MAX_LENGTH = 300
