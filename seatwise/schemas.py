"""Input table schemas and constants for special column values."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of the `subject` column for the two exam tracks.
LIBERAL_ARTS = "文史"
SCIENCE = "理工"

# The upstream placeholder for unknown values, and the null marker used in delimited files.
PLACEHOLDER = "None"
NULL_TOKEN = "\\N"


def _build_string_schema(**comments: str) -> StructType:
    return StructType(
        [
            StructField(name, StringType(), True, {"comment": text})
            for name, text in comments.items()
        ]
    )


ADMISSIONS = _build_string_schema(
    id="Record number; not unique",
    sid="Student user the record belongs to",
    school="University name, sometimes with a campus",
    city_code="Code of the province of origin",
    city="Province the students come from",
    subject="Exam track",
    sub_type="Category of the major",
    major_code="Code of the major; leading zeros and letters matter",
    stu_time="Years of study",
    batch="Admission batch",
    state="Status of the plan",
    type="Kind of training",
    year="Admission year",
    level="Degree level",
    profess="Name of the major",
    plan="Planned seats, as delivered",
    uniname="University name",
    unicode="University code",
)
ADMISSION_COLUMNS = tuple(ADMISSIONS.names)

ADMISSION_LINES = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("issued_at", TimestampType())
    .add("arrived_at", TimestampType())
    .add("line", StringType())
)

STUDENT = (
    StructType()
    .add("id", LongType())
    .add("sid", StringType())
    .add("nickname", StringType())
    .add("city", StringType())
    .add("subject", StringType())
    .add("exam_year", IntegerType())
    .add("score", DoubleType())
    .add("updated_at", TimestampType())
    .add("remark", StringType())
)

EXAM_CANDIDATES = _build_string_schema(
    site_code="Exam site",
    city="Province of the site",
    year="Exam year",
    subject="Exam track",
).add("candidates", LongType())

UNIVERSITIES = _build_string_schema(
    uni_name="Registered name",
    city="Province where it stands",
    parent_name="Institution it is a branch of",
)
FIRST_CLASS = _build_string_schema(
    city="Province where the university stands",
    uni_name="University name",
    discipline="Recognised discipline",
)

_COHORT = _build_string_schema(uni_name="Member of the cohort")
_COHORT_LOCATIONS = _build_string_schema(
    city="Province where the university stands", uni_name="Member of the cohort"
)

# Manually maintained lookup tables loaded from text files.
LISTS = {
    "province_name": _build_string_schema(
        p_name="Province, municipality or autonomous region"
    ),
    "name_985": _COHORT,
    "name_211": _COHORT,
    "province_985": _COHORT_LOCATIONS,
    "province_211": _COHORT_LOCATIONS,
}

# All tables loaded from text files as a full refresh.
LOOKUP_TABLES = LISTS | {
    "exam_candidates": EXAM_CANDIDATES,
    "universities": UNIVERSITIES,
    "first_class": FIRST_CLASS,
}

TABLES = {
    "admissions": ADMISSIONS,
    "admission_lines": ADMISSION_LINES,
    "student": STUDENT,
    "student_later": STUDENT,
    **LOOKUP_TABLES,
}
