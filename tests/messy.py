"""Generate small synthetic datasets covering the data quality issues that the table schemas allow.

Every column has nulls, empty strings, placeholders and whitespace padding. Rows and keys are duplicated, and each key
column is skewed so that one value appears in about a third of the rows.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seatwise.schemas import ADMISSION_COLUMNS, NULL_TOKEN, TABLES

# Synthetic, deliberately corrupted strings. U+FF5E and U+20000 sort differently in UTF-8 and UTF-16.
DIRTY_STRINGS = [
    None,
    None,
    None,
    "",
    "None",
    " None ",
    " ",
    "\\N",
    "　",
    '"',
    "a,b",
    "～",
    "\U00020000",
    "NULL",
    "x\ny",
]
NUMERIC_STRINGS = [
    "3",
    "1",
    "2",
    "5",
    "8",
    "40",
    "300",
    "4.5",
    " 7 ",
    "004",
    "0",
    "-1",
    "1e2",
    "+6",
    ".5",
    "5.",
    "12345678901",
]
INVALID_NUMERIC_STRINGS = [
    "5人",
    "10-12",
    "１２",
    "nan",
    "Infinity",
    "5d",
    "1_0",
    "0x10",
    "1e999",
    "-",
    ".",
]
CITIES = ["甲", "乙", "丙", "丁", "甲省", "戊", "己"]
UNIVERSITIES = [
    "东海大学",
    "东海学院",
    "东湖大学",
    "东大学",
    "东海海大学",
    "东海大学 ",
    "a",
    "A",
]
UNIVERSITIES += [f"校{n}" for n in range(22)]
CODES = ["080901", "80901", "100405TK", "100405tk"] + [f"05{n:04}" for n in range(14)]
MAJORS = [
    "会计",
    "会计(中外)",
    "会计（ 中外 ）(中外)",
    "英语(a(b))",
    "英语(",
    "法学()",
    "法学（x)(y）",
]
MAJORS += ['a"b', "b\\", "长" * 2500]
DISCIPLINES = ["星轨测绘科学", "星轨测绘科学(自定)", "化学"]
YEARS = [
    "2025",
    "2018",
    "2019",
    "2020",
    "2022",
    "2023",
    "2024",
    "2026",
    "2021年",
    " 2020",
    "0999",
    "２０２０",
]

_VALUES_BY_COLUMN = {
    "id": ["7", "007", "id"] + [str(n * 37) for n in range(400)],
    "sid": [f"u{n}" for n in range(60)],
    "city": CITIES,
    "subject": ["理工", "文史", "文史", "综合", " 文史"],
    "sub_type": ["工", "理", "文", "医", "法"],
    "major_code": CODES,
    "year": YEARS,
    "profess": MAJORS,
    "plan": NUMERIC_STRINGS * 3 + INVALID_NUMERIC_STRINGS,
    "uniname": UNIVERSITIES,
}
_START_TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list, dirty_values: list = DIRTY_STRINGS):
        draw = self.random.random()
        return (
            values[0]
            if draw < 0.33
            else self.random.choice(dirty_values if draw > 0.9 else values)
        )

    def fact(self) -> tuple:
        row = {
            name: self.pick(_VALUES_BY_COLUMN.get(name, ["x", "y"]))
            for name in ADMISSION_COLUMNS
        }
        # Occasionally assign the next university's code, so that shared codes link names transitively.
        if row["uniname"] in UNIVERSITIES:
            row["unicode"] = self.pick(
                [f"{UNIVERSITIES.index(row['uniname']):05}"], [None, "", "None"]
            )
            if self.random.random() < 0.03:
                row["unicode"] = f" {UNIVERSITIES.index(row['uniname']) + 1:05}"
        return tuple(row.values())

    def line(self) -> str:
        fields = [NULL_TOKEN if value is None else value for value in self.fact()]
        malformed_rows = [
            [],
            fields[:5],
            fields[:17],
            fields + ["extra"],
            [",".join(fields)],
            ADMISSION_COLUMNS,
        ]
        return "\t".join(self.pick([fields], malformed_rows))

    def moment(self) -> datetime:
        return _START_TIME + timedelta(
            hours=12 * self.random.randrange(180),
            microseconds=self.random.choice([0, 0, 1, -1]),
        )

    def lines(self) -> list[tuple]:
        files = {
            f"f{n}": [self.line() for _ in range(200 if n == 0 else 30)]
            for n in range(12)
        }
        files |= {
            "again": files["f1"][::-1],
            "cut": files["f2"][:-1],
            "doubled": files["f3"] + files["f3"][:1],
        }
        rows = []
        for file_name, file_lines in files.items():
            arrived_at = self.moment()
            issue_times = [
                arrived_at,
                arrived_at - timedelta(days=1),
                self.moment(),
                self.moment(),
            ]
            rows += [
                (file_name, self.pick(issue_times, [None]), arrived_at, text)
                for text in file_lines
            ]
        rows += [("copies", *rows[0][1:])] * 20
        self.random.shuffle(rows)
        return [(3 * i - 50, *row) for i, row in enumerate(rows)]

    def student(self, student_id: int) -> tuple:
        string_fields = [
            self.pick(_VALUES_BY_COLUMN.get(name, ["😀"]))
            for name in ("sid", "nickname", "city", "subject")
        ]
        typed_fields = (
            self.pick([2020, 2025], [None]),
            self.pick([0.1, 750.0], [None]),
            self.pick([self.moment()], [None]),
        )
        return (
            student_id,
            *string_fields,
            *typed_fields,
            self.pick([None, "a\tb\r\n", "长" * 40_000]),
        )

    def rows(self, count: int, *column_values: list) -> list[tuple]:
        rows = [
            tuple(self.pick(values) for values in column_values) for _ in range(count)
        ]
        return rows + rows[:3]


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate messy rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    facts = [generator.fact() for _ in range(1500)]
    sites = generator.rows(60, ["s1", "s2"], CITIES[:-1] + ["庚"], YEARS, ["理工"])
    tables = {
        "admissions": facts + facts[:40] + facts[:1] * 30,
        "admission_lines": generator.lines(),
        "student": [
            generator.student(student_id)
            for student_id in [-(2**63), 2**63 - 1, *range(0, 500, 7)]
        ],
        "exam_candidates": [
            (*site, 0 if site[1] == "戊" else generator.pick([10, 250, 4000], [None]))
            for site in sites
        ],
        "universities": generator.rows(
            40,
            UNIVERSITIES[::2] + UNIVERSITIES[9:],
            CITIES,
            [None, "总校"] + UNIVERSITIES,
        ),
        "province_name": generator.rows(12, CITIES[:4] + ["庚", "辛"]),
        "name_985": generator.rows(10, UNIVERSITIES + ["无"]),
        "name_211": generator.rows(25, UNIVERSITIES + ["无"]),
        "province_985": generator.rows(20, CITIES, UNIVERSITIES),
        "province_211": generator.rows(40, CITIES, UNIVERSITIES),
        "first_class": generator.rows(
            60, CITIES, ["峤崧筠垣财贸大学"] + UNIVERSITIES, DISCIPLINES
        ),
    }
    upserted_students = [
        generator.student(student_id) for student_id in range(350, 600, 7)
    ]
    return tables | {"student_later": tables["student"][1:45] + upserted_students}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as three Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])[part::3]
            ]
            table = pa.Table.from_pylist(records, to_arrow_schema(schema))
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)
