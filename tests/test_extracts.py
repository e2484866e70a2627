import gzip
from collections import Counter
from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.sources import extracts
from tests.support import get_executed_plan, create_df, ordered_rows, rows

ID_NAME_SCHEMA = schemas.columns(id=schemas.INT, name=schemas.TEXT)
REFUSED = "refused"

# Synthetic field values, both valid and deliberately malformed.
CONVERSIONS = {
    schemas.INT: {
        **{
            "": None,
            " 6 ": 6,
            "+7": 7,
            "-0": 0,
            "007": 7,
            "-2147483648": -(2**31),
            "2147483647": 2**31 - 1,
        },
        **dict.fromkeys(
            [
                " ",
                "\t7",
                "7\r",
                "1.0",
                "1e3",
                "0x1",
                "٣",
                "--1",
                "+",
                "7 7",
                "2147483648",
            ],
            REFUSED,
        ),
    },
    schemas.BIGINT: {"9223372036854775807": 2**63 - 1, "9223372036854775808": REFUSED},
    schemas.DATE: {
        **{
            " 2024-02-29 ": date(2024, 2, 29),
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-1",
                "2024",
                "2024-01-01 00:00:00",
                "today",
            ],
            REFUSED,
        ),
    },
    schemas.TIMESTAMP: {
        **{
            "2024-03-10": datetime(2024, 3, 10),
            " 2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        },
        **dict.fromkeys(
            [
                f"2024-01-01{time}"
                for time in (" 24:00:00", " 23:59:60", "T10:00:00", " 10:00")
            ],
            REFUSED,
        ),
    },
    schemas.TEXT: {
        "": None,
        " ": " ",
        '"x"': '"x"',
        "\U0001d4b9" * 50: "\U0001d4b9" * 50,
        "x" * 50 + " ": REFUSED,
    },
}


def create_extract_lines_df(spark, lines):
    return create_df(
        spark,
        schemas.EXTRACT_LINES,
        [("f", 1, line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


@pytest.mark.parametrize("data_type", CONVERSIONS, ids=str)
def test_field_type_conversion_is_strict(spark, data_type):
    cases = CONVERSIONS[data_type]
    schema = schemas.columns(value=data_type, last=schemas.TEXT)
    parsed_df = extracts.parse_lines(
        create_extract_lines_df(spark, ["header", *(f"{field},x" for field in cases)]),
        schema,
    )
    results = ordered_rows(parsed_df.orderBy("line_no").select("value", "reason"))
    assert (
        dict(zip(cases, (REFUSED if reason else value for value, reason in results)))
        == cases
    )


def test_lines_are_skipped_accepted_or_rejected_with_first_error(spark):
    long_name = "x" * 51
    lines_df = create_extract_lines_df(
        spark,
        [
            "1,header",
            "",
            "\r",
            "4,a\r",
            "5,a\r\r",
            "6",
            '7,"a,b"',
            f"x,{long_name}",
            f"9,{long_name}\r",
            ",",
        ],
    )
    assert rows(
        extracts.get_accepted_lines(lines_df, ID_NAME_SCHEMA).drop("chunk_no")
    ) == Counter([(4, 4, "a"), (5, 5, "a\r"), (10, None, None)])
    assert rows(
        extracts.get_rejected_lines(lines_df, ID_NAME_SCHEMA).drop(
            "source_file", "chunk_no"
        )
    ) == Counter(
        [
            (6, "field_count", None, "6"),
            (7, "field_count", None, '7,"a,b"'),
            (8, "bad_value", "id", f"x,{long_name}"),
            (9, "too_long", "name", f"9,{long_name}\r"),
        ]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    path = tmp_path / "pairs.csv"
    path.write_bytes(
        "\r\n".join(
            ["id,name", *(f"{n},é{n}" if n % 9 else "" for n in range(2, 1000))]
        ).encode()
    )
    ingested_df = extracts.csv_ingest(spark, str(path), ID_NAME_SCHEMA)
    assert rows(ingested_df) == Counter(
        (1, n, n, f"é{n}") for n in range(2, 1000) if n % 9
    )


@pytest.mark.parametrize(
    "limit, shuffled", [(extracts.MAX_SPLIT_TABLE_BYTES, False), (0, True)]
)
def test_text_is_shuffled_only_when_split_table_exceeds_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch, tmp_path, limit, shuffled
):
    monkeypatch.setattr(extracts, "MAX_SPLIT_TABLE_BYTES", limit)
    (tmp_path / "pairs.csv").write_text("id,name\n1,a\n")
    lines_df = extracts.read_numbered_lines(spark, str(tmp_path), ["pairs.csv"])
    assert ("Exchange hashpartitioning" in get_executed_plan(lines_df)) == shuffled
    assert rows(lines_df) == Counter(
        [("pairs.csv", 1, 1, "id,name"), ("pairs.csv", 1, 2, "1,a")]
    )


def test_reads_directory_of_plain_and_compressed_chunks(spark, tmp_path):
    chunks_dir = tmp_path / "pairs.csv"
    chunks_dir.mkdir()
    (chunks_dir / "a.csv").write_text("id,name\n1,a\n")
    (chunks_dir / "b.csv.gz").write_bytes(gzip.compress(b"id,name\n2,b\n3,c\n"))
    ingested_df = extracts.csv_ingest(spark, str(chunks_dir), ID_NAME_SCHEMA)
    assert rows(ingested_df) == Counter(
        [(1, 2, 1, "a"), (2, 2, 2, "b"), (2, 3, 3, "c")]
    )


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(extracts.MissingExtract):
        extracts.csv_ingest(spark, str(tmp_path / "absent.csv"), ID_NAME_SCHEMA)


def test_too_many_rejects_raises_unless_limit_is_disabled(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    path.write_text("id,name\n1,a\n" + "broken\n" * 11)
    with pytest.raises(extracts.TooManyRejects, match="11 rejected lines"):
        extracts.csv_ingest(spark, str(path), ID_NAME_SCHEMA)
    assert (
        extracts.csv_ingest(spark, str(path), ID_NAME_SCHEMA, max_rejects=None).count()
        == 1
    )
