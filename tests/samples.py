"""Small raw test tables. All people, companies and malformed lines in them are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.sources.inputs import RAW_SCHEMAS

# Column order of the sample rows. `line_no` is derived from the row index; other columns are null.
INPUT_COLUMNS = {
    "raw_patents": (
        "patent_id",
        "patent_title",
        "patent_date",
        "patent_type",
        "num_claims",
    ),
    "raw_inventors": (
        "patent_id",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "location_id",
    ),
    "raw_assignees": (
        "patent_id",
        "assignee_id",
        "raw_assignee_organization",
        "location_id",
    ),
    "raw_locations": ("location_id", "disambig_country", "disambig_city"),
    "raw_cpc": (
        "patent_id",
        "cpc_sequence",
        "cpc_section",
        "cpc_class",
        "cpc_subclass",
    ),
    "raw_wipo": ("patent_id", "wipo_field_title"),
    "patent_updates": (
        "update_id",
        "patent_id",
        "change_type",
        "patent_title",
        "patent_date",
        "issued_at",
        "received_at",
    ),
    "delivery_lines": ("file_name", "line_text"),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_raw_table(table: str, rows: list[tuple]) -> pa.Table:
    """Build a raw table in file order with gaps in its line numbers. Pad short rows with nulls."""
    columns = [column.split() for column in RAW_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        dict(zip(INPUT_COLUMNS[table], row), line_no=3 * index + 1)
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write the raw tables as Parquet, with rows in reverse order. Omitted tables are empty."""
    for table in RAW_SCHEMAS:
        ordered_table = build_raw_table(table, rows.get(table, []))
        reversed_table = (
            ordered_table[::-1] if ordered_table.num_rows else ordered_table
        )
        pq.write_table(reversed_table, folder / f"{table}.parquet")
    return str(folder)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def generate_skewed_tables(seed: int, rows: int = 300) -> dict[str, list[tuple]]:
    """Generate random tables with ties and duplicates; one value fills a third of each column."""
    rng = random.Random(seed)

    def generate_rows(*columns: list) -> list[tuple]:
        def sample_value(values: list):
            return rng.choices([values[0], None, rng.choice(values)], [5, 1, 9])[0]

        return [tuple(map(sample_value, columns)) for _ in range(rows)]

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{number}" for number in range(count)]

    patent_ids = make_ids("P", rows // 2)
    location_ids = make_ids("l", rows // 2)
    dates = [
        f"{year}-0{month}-30"
        for year in range(2026, 1998, -1)
        for month in (1, 2, 3, 4)
    ]
    titles = ["Solar pump", "Wind PUMP", "Steel valve, solar", "x"]
    company_names = [
        f"Firm{sep}number {number}" for number in range(rows) for sep in (" ", "-")
    ]
    timestamps = [
        march_datetime(day, hour) for day in range(1, 32, 3) for hour in (0, 23)
    ]
    updates = generate_rows(
        patent_ids, ["correct", "new", "withdraw"], titles, dates, timestamps
    )
    lines = [line for _, line in EDGE_CASE_TABLES["delivery_lines"]]
    file_names = [
        prefix + letter
        for prefix in ("patent_", "inventor_", "assignee_")
        for letter in "abcxyz"
    ]
    return {
        "raw_patents": generate_rows(
            patent_ids, titles, dates, ["utility", "design"], ["1", "20", "x"]
        ),
        "raw_inventors": generate_rows(
            patent_ids,
            make_ids("i", rows // 3),
            make_ids("A", 6),
            make_ids("B", 6),
            location_ids,
        ),
        "raw_assignees": generate_rows(
            patent_ids, make_ids("c", rows // 6), company_names, location_ids
        ),
        "raw_locations": generate_rows(
            location_ids, make_ids("C", 45), make_ids("Town", 9)
        ),
        "raw_cpc": generate_rows(
            patent_ids, ["0", "1"], list("GAHYg"), make_ids("K", 3), make_ids("S", 12)
        ),
        "raw_wipo": generate_rows(patent_ids, make_ids("Field ", 14)),
        "patent_updates": rng.choices(
            [
                (update_id, *update, march_datetime(20))
                for update_id, update in enumerate(updates)
            ],
            k=rows,
        ),
        "delivery_lines": EDGE_CASE_TABLES["delivery_lines"]
        + [row for row in generate_rows(file_names, lines) if None not in row],
    }


def march_datetime(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, microsecond=microsecond)


EDGE_CASE_TABLES = {
    "raw_patents": [
        ("P1", "Solar valve", "2018-06-19", "utility", "012"),
        ("P2", None, "2018-07-03", "utility", "3"),
        ("P1", "Later copy", "2019-01-01", "design", "1"),
        ("P3", "Wind pump", "pending"),
        ("P3", "Wind pump", "2020-01-07"),
        ("P4", ' A "solar"\tPUMP, pump\\\r\nand more\n', "2021-03-02"),
        ("007", "NA", "2000-12-26"),
        ("7", "null", "2001-01-02"),
        ("P5", "", "2026-01-06"),
        ("P6", "\u212aelvin cafés \u0130stanbul 3Dprint", "2020-02-29"),
        ("P7", "Unknown", "2019-05-07", None, "n/a"),
        ("P8", "Solar valve", "2018-06-19", "utility", "99999999999"),
        (None, "No id", "2018-06-19"),
        ("", "Empty id", "2025-12-30"),
        ("B1", "Impossible day", "2018-02-30"),
        ("B2", "Short month", "2018-6-9"),
        ("B3", "Padded", " 2018-06-19"),
        ("B4", "Line break", "2018-06-19\n"),
        ("B5", "With time", "2018-06-19 00:00:00"),
        ("B6", "Zeros", "0000-00-00"),
        ("E1", "Before the calendar reform", "0999-10-10"),
        ("E2", "Far ahead", "9999-12-31"),
    ],
    "raw_inventors": [
        ("P1", "i1", "Ann", "Lee", "l1"),
        ("P2", "i1", "Anne", "Lee", "l2"),
        ("P1", "i2", "\u00a0Ann", "Lee\t\u3000", "l2"),
        ("P1", "i2", "\u00a0Ann", "Lee\t\u3000", "l2"),
        ("P3", "i3", None, "Öst", "l9"),
        ("P4", "i4", None, None, None),
        ("P5", "i5", "Bo", "Kim", "l1"),
        ("P9", "i3", None, "O\u0308st", "l1"),
        ("P2", None, "No", "Id", "l1"),
        (None, "i6", "\U0001d400", "Astral", "l3"),
        ("P4", "i6", "Other", "Name", "l1"),
        ("P4", "i7", "\uff21", "Wide", "l5"),
        ("P4", "i1", "Ann", "Lee", "l1"),
        ("P6", "i1", "Ann", "Lee", "l4"),
        ("P7", "i1", "Ann", "Lee", "l1"),
        ("P7", "i1", "Ann", "Lee", "l3"),
        ("P8", "i1", "Ann", "Lee", "l1"),
        ("P8", "i2", "Ann", "Lee", "l2"),
        ("007", "i1", "Ann", "Lee", "l1"),
        ("7", "i5", "Bo", "Kim", "l1"),
        ("E1", "i5", "Bo", "Kim", "l1"),
        ("", "", "Empty ", " Id", "l6"),
        (None, "i8", "No", "Patent", "l7"),
        (None, None, None, None, "l8"),
    ],
    "raw_assignees": [
        ("P1", "c1", "Acme Works", "l1"),
        ("P1", "c2", "Birch Labs"),
        ("P1", "c2", "Birch Labs"),
        ("P2", "c1", "Acme Inc", "l2"),
        ("P3", "c3", None),
        ("P4", "c2", "BIRCH-LABS.", "l3"),
        ("P9", "c1", "Acme Works"),
        ("P6", "c3", "Named later", "l6"),
        (None, "c4", "acme, inc."),
        ("P7", "c5", "Acme Works"),
        ("P7", "c1", "Acme Works"),
        ("P8", "c6", "Acme W\U0001d400rks"),
        ("007", "c7", "Birch Laabs"),
        ("7", "c7", "---"),
        ("7", "c8", "Birch Lbas"),
        ("E1", "c8", "..."),
        ("P5", None, "No id", "l1"),
        ("", "", ' "Quoted", Ltd. '),
    ],
    "raw_locations": [
        ("l1", "US", "Northam"),
        ("l1", "DE", "Nordheim"),
        ("l2", "JP", None),
        ("l3", "NA", "Southam"),
        ("l4", None, "Nowhere"),
        ("l4", "FR", "Nowhere"),
        ("l5", "us", "Eastam"),
        ("l6", "Unknown", "Westam"),
        (None, "XX", "No id"),
    ],
    "raw_cpc": [
        ("P1", "0", "G", "G01", "G01B"),
        ("P1", "0", "G", "G01", "G01B"),
        ("P1", "1", "H", "H02", "H02K"),
        ("P1", "2", "g", "G01", "G01C"),
        ("P2", "0", "H", "H02", "H02K"),
        ("P2", "0", "G ", None, "G01B"),
        ("P4", "1", "A", "G01", "G01B"),
        ("P6", "0", None, "A01", "A01B"),
        ("P9", "0", "Y", "Y02", None),
        (None, "0", "B", "B01", "B01D"),
    ],
    "raw_wipo": [
        ("P1", "Engines, pumps"),
        ("P1", "Engines, pumps"),
        ("P1", "Optics"),
        ("P2", "OPTICS"),
        ("P4", " Optics"),
        ("P4", "Optics"),
        ("P6", None),
        ("007", "Optics"),
        ("P9", "Optics"),
        (None, "Textiles"),
    ],
    "patent_updates": [
        (
            1,
            "P1",
            "correct",
            "Solar valve",
            "2018-06-19",
            march_datetime(1, 23),
            march_datetime(8, 23),
        ),
        (
            2,
            "P1",
            "correct",
            "Newest",
            "2019-01-01",
            march_datetime(9),
            march_datetime(9),
        ),
        (
            3,
            "P1",
            "correct",
            "Overtaken",
            "2017-01-03",
            march_datetime(2),
            march_datetime(9, microsecond=1),
        ),
        (
            2,
            "P1",
            "correct",
            "Newest",
            "2019-01-01",
            march_datetime(9),
            march_datetime(9),
        ),
        (
            4,
            "P2",
            "withdraw",
            "Ignored title",
            "2018-07-03",
            march_datetime(3),
            march_datetime(3),
        ),
        (5, "P2", "withdraw", None, None, march_datetime(4), march_datetime(4)),
        (6, "P4", "withdraw", None, None, march_datetime(5), march_datetime(5)),
        (7, "P4", None, None, "2022-2-1", march_datetime(5), march_datetime(5)),
        (8, "N1", "new", "Fresh", "2024-01-02", march_datetime(6), march_datetime(30)),
        (9, "N2", "withdraw", None, None, march_datetime(6), march_datetime(6)),
        (
            10,
            "P6",
            "Withdraw",
            "Still here",
            "2020-02-29",
            march_datetime(7),
            march_datetime(7),
        ),
        (
            11,
            None,
            "new",
            "No patent",
            "2024-01-02",
            march_datetime(7),
            march_datetime(7),
        ),
        (12, "P7", "withdraw", None, None, None, march_datetime(7)),
    ],
    "delivery_lines": [
        ("patent_a", "title\tpatent_id\tpatent_title\tpatent_date\tpatent_id"),
        ("patent_b+ %.tsv", '"patent_id"\t"title"'),
        ("patent_a", 'ignored\t01\t"Tab\tand ""quote"""\t2018-06-19\t99'),
        ("patent_a", "ignored\t02\t\t2018-6-9"),
        ("patent_a", '\t03\t5" pipe\\'),
        ("patent_a", ""),
        ("patent_a", 'x\t04\t"never closed'),
        ("patent_a", 'x\t05\t"closed" early'),
        ("patent_a", 'x\t06\t"odd""'),
        ("patent_a", "x\t07\ta\tb\tc\t"),
        ("patent_a", '"'),
        ("patent_a", "\t\t\t\t"),
        ("patent_b+ %.tsv", '"01"\t"Second sighting"'),
        ("patent_b+ %.tsv", '"04"\t""'),
        ("patent_b+ %.tsv", '""""\t "spaced" \r'),
        ("patent_c", "patent_id\t"),
        ("patent_c", "08\tunder no name"),
        ("patent_d", "number\tpatent_title"),
        ("patent_d", "09\tNo id column"),
        ("patent_e", '"patent_id'),
        ("patent_e", "10"),
        ("patent_e", ""),
        ("patent_f", ""),
        ("patent_f", '"11'),
        ("patent_g", "patent_id"),
        (
            "inventor_a",
            "key\tdisambig_inventor_name_last\tdisambig_inventor_name_first\tlocation_id",
        ),
        ("inventor_a", "i1\tLee\u3000\t Ann\tl3"),
        ("inventor_a", "i2"),
        ("inventor_b", "disambig_inventor_name_last\tinventor_id"),
        ("inventor_b", "Kim\ti3 "),
        ("assignee_a", "x_organization\tassignee_id\traw_assignee_organization"),
        ("assignee_a", "Other\tc1\t Acme "),
        ("assignee_a", "Other\tc2"),
        ("assignee_b", "key\t\tx_organization\ty_organization"),
        ("assignee_b", "c3\t0\tNA\tOther"),
        ("assignee_c", "key\towner"),
        ("assignee_c", "c4\tBy position"),
        ("assignee_d", "assignee_id"),
        ("assignee_d", "c5"),
    ],
}
