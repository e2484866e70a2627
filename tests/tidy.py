"""Raw source tables with no data quality issues. All test data is synthetic."""

from datetime import date, datetime

from starloom import schemas

CLEAN_SNAPSHOT = {
    schemas.CUSTOMERS: [
        (1, "CU1", "Ada", "Oak", "S", "F", date(2020, 1, 1)),
        (2, "CU2", "Ben", "Elm", "M", "M", date(2020, 1, 2)),
    ],
    schemas.PRODUCTS: [(1, "AA-BB-P1", "Bell", 4, "R", datetime(2020, 1, 1), None)],
    schemas.SALES: [
        ("SO1", "P1", 1, 20240105, 20240107, 20240119, 20, 2, 10),
        ("SO2", "P1", 2, 20240205, 20240207, 20240219, 10, 1, 10),
        ("SO3", "P1", 2, 20240305, 20240307, 20240319, 10, 1, 10),
    ],
    schemas.DEMOGRAPHICS: [
        ("NASCU1", date(1980, 5, 6), "Female"),
        ("CU2", date(1990, 7, 8), "M"),
    ],
    schemas.LOCATIONS: [("CU-1", "DE"), ("CU-2", "Canada")],
    schemas.CATEGORIES: [("AA_BB", "Gear", "Bells", "No")],
}
