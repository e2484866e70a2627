"""Small source tables in which nearly every row is an edge case. All names and values are synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and keys that match only after normalization are common.
"""

import random
from datetime import date, datetime, timedelta

from starloom import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

IDS = [None, -1, 0, 2**40, 63, 64, *range(1, 20)]
NUMBERS = [f"CU{n:02}" for n in range(30)]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ada",
    " Ada",
    "ADA ",
    "Adá",
    "Ida",
    "Adda",
    "\tAda",
    "A\U0001d4b9a",
]
LAST_NAMES = [None, "", "Oak", "Oak", "Oak", " oak", "Oaks", "Oak "]
DAYS = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2020, 2, 29),
    date(2024, 1, 1),
    date(2024, 1, 2),
]
BIRTHDATES = [
    None,
    date(1900, 1, 1),
    date(1925, 1, 1),
    date(2000, 2, 29),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
GENDERS = [None, "", "F", " f ", "M\r", "female", " Male \r\n", "M\t", "X"]
COUNTRIES = [
    None,
    "",
    " ",
    "\r",
    "DE",
    "de\r",
    " USA ",
    "United\n States",
    "UK",
    " Spain\r",
    "France\t",
    "日本",
]
SHORT_KEYS = ["P1", "p1", "P1 ", " P1", "P2", "P3", "P4", "P5", "P-6", ""]
CATEGORY_KEYS = ["AA-BB", "aa-bb", "CC-DD", "ZZ-ZZ"]
START_TIMES = [
    None,
    *(
        datetime(2023, 1, 1) + timedelta(hours=hours)
        for hours in (0, 5, 24, 2000, 9000, 9001)
    ),
]
SALES_DATES = [
    *(
        None,
        0,
        -20230101,
        2023011,
        202301011,
        20230231,
        20231301,
        20230100,
        10000101,
        19000101,
        20500102,
        99991231,
    ),
    *(
        20230101,
        20230102,
        20230228,
        20230301,
        20231231,
        20240101,
        20240228,
        20240229,
        20240301,
        20240630,
    )
    * 3,
    *(20240701, 20241031, 20241101, 20241231, 20250101),
]
DELIVERY_TIMES = [
    datetime(2025, 3, 1) + timedelta(hours=hours)
    for hours in (0, 6, 168, 169, 194, 362, 363, 1000)
]

# Deliberately malformed CSV fields, mixed with a few valid ones.
DATE_FIELDS = [
    "",
    " ",
    " 2024-02-29 ",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "2024-1-1",
    "2024",
]
TIME_FIELDS = [
    " 02:30:00 ",
    " 24:00:00",
    " 23:59:60",
    "T10:00:00",
    " 10:00",
    " 10:00:00.5",
    " 10:00:00Z",
]
FIELDS = {
    schemas.TEXT: [
        "",
        " ",
        '"x"',
        "a\rb",
        "é" * 50,
        "é" * 51,
        "\U0001d4b9" * 50,
        "x" * 50 + " ",
    ],
    schemas.INT: [
        "",
        " ",
        " 7 ",
        "+7",
        "-0",
        "007",
        "\t7",
        "7\r",
        "1.0",
        "1e3",
        "٣",
        "-2147483649",
        "2147483648",
    ],
    schemas.BIGINT: [
        "",
        " ",
        " +7",
        "7 7",
        "-",
        "--1",
        "-9223372036854775808",
        "9223372036854775808",
    ],
    schemas.DATE: [*DATE_FIELDS, "2024-01-01T"],
    schemas.TIMESTAMP: [*DATE_FIELDS, *(f"2024-03-10{time}" for time in TIME_FIELDS)],
}


def generate_edge_case_tables(seed):
    """Generate edge-case rows for all source tables, as lists of tuples keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_customer_number(*templates):
        return pick([None, " ", *[pick(templates).format(pick(NUMBERS))] * 12])

    def make_customer():
        key = make_customer_number("{}", "{}", "{}  ", " {}") or pick(
            ["", None if seed % 2 else ""]
        )
        codes = pick([None, "S", " m ", "Single"]), pick(GENDERS)
        return (
            pick(IDS),
            key and pick([key, key.lower()]),
            pick(FIRST_NAMES),
            pick(LAST_NAMES),
            *codes,
            pick(DAYS),
        )

    def make_product():
        key = pick([None, "AA", *[f"{pick(CATEGORY_KEYS)}-{pick(SHORT_KEYS)}"] * 10])
        name = pick([None, "Bell", " Bell", "Lamp 2"])
        cost = pick([None, -3, 0, 5, 9])
        return (
            pick(IDS),
            key,
            name,
            cost,
            pick([None, "M", "r ", " T", "S", "X"]),
            pick(START_TIMES),
            pick(START_TIMES),
        )

    def make_sale():
        order_number = pick(
            [
                None,
                *[
                    pick(["SO{}", "SO{}", "so{}", "SO{} ", " SO{}"]).format(
                        rng.randrange(25)
                    )
                ]
                * 15,
            ]
        )
        quantity = pick([None, 0, -2, 1, 1, 2, 3, 70_000])
        price = pick([None, 0, -10, 7, 10, 10, INT_MIN, INT_MAX])
        amount = pick([None, 0, -7, 7, 10, 20, 21, 30, INT_MIN])
        keys = pick([None, "NONE", "P7", *SHORT_KEYS]), pick([*IDS, 30, 31, 32])
        return (
            order_number,
            *keys,
            pick(SALES_DATES),
            pick(SALES_DATES),
            pick(SALES_DATES),
            amount,
            quantity,
            price,
        )

    def make_demographics():
        return (
            make_customer_number("{}", "NAS{}", "nas{} ", "NASNAS{}", " NAS{}"),
            pick(BIRTHDATES),
            pick(GENDERS),
        )

    def make_location():
        return make_customer_number("{}", "-{}-", "{} ", "–{}"), pick(COUNTRIES)

    def make_category():
        labels = pick([None, "Gear", " Gear", "Wear"]), pick([None, "Bells", " "])
        return (
            pick([None, "AA_BB", "aa_bb ", "CC_DD", "AA"]),
            *labels,
            pick([None, "Yes", " no\r", "No ", "Maybe"]),
        )

    def generate_with_duplicates(make_row, count):
        records = [make_row() for _ in range(count)]
        return records + rng.sample(records, count // 8)

    def make_customer_increment():
        return pick([*IDS, 30, 30, 31, 33]), *make_customer()[1:], pick(DELIVERY_TIMES)

    def make_product_increment():
        version_id, key, *attributes = make_product()
        return (
            pick([version_id, 40, 41]),
            pick([key, key, "AA-BB-p7"]),
            *attributes,
            pick(DELIVERY_TIMES),
        )

    snapshot = {
        schemas.CUSTOMERS: generate_with_duplicates(make_customer, 90),
        schemas.PRODUCTS: generate_with_duplicates(make_product, 70),
        schemas.SALES: generate_with_duplicates(make_sale, 400),
        schemas.DEMOGRAPHICS: generate_with_duplicates(make_demographics, 60),
        schemas.LOCATIONS: generate_with_duplicates(make_location, 40),
        schemas.CATEGORIES: generate_with_duplicates(make_category, 8),
    }
    return {
        **snapshot,
        schemas.CUSTOMER_INCREMENTS: generate_with_duplicates(
            make_customer_increment, 60
        ),
        schemas.PRODUCT_INCREMENTS: generate_with_duplicates(
            make_product_increment, 30
        ),
        schemas.SALES_INCREMENTS: generate_with_duplicates(
            lambda: (*make_sale(), pick(DELIVERY_TIMES)), 80
        ),
        schemas.EXTRACT_LINES: to_extract_lines(snapshot, spoil=rng),
    }


def to_extract_lines(snapshot, spoil=None, chunk_size=35):
    """Serialize raw tables as chunked CSV extract lines. Pass a `random.Random` as `spoil` to corrupt some of them."""
    lines = [("source_crm/notes.csv", 1, 2, "not,an,extract")]
    for table, source_file in schemas.EXTRACT_FILES.items():
        schema = schemas.BRONZE_SCHEMAS[table]
        csv_lines = []
        for record in snapshot.get(table, []):
            fields = [
                "" if value is None else str(value).replace("\n", "").replace("\r", "")
                for value in record
            ]
            if spoil and spoil.random() < 0.25:
                position = spoil.randrange(len(fields))
                fields[position] = spoil.choice(
                    [*FIELDS[schema[position].dataType], '"a,b"']
                )
            csv_lines.append(
                ",".join(fields) + (spoil.choice(["", "", "\r"]) if spoil else "")
            )
        csv_lines += ["", "\r", "\r\r", " "] if spoil else []
        for start in range(0, max(len(csv_lines), 1), chunk_size):
            chunk = [",".join(schema.names), *csv_lines[start : start + chunk_size]]
            lines += [
                (source_file, 2 * start + 1, line_no, text)
                for line_no, text in enumerate(chunk, start=1)
            ]
    return lines
