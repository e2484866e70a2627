"""Schemas for all source and warehouse tables. All columns are nullable because the sources enforce no constraints."""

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

TEXT_WIDTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

TEXT, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_INCREMENTS = "crm_cust_increments"
PRODUCT_INCREMENTS = "crm_prd_increments"
SALES_INCREMENTS = "crm_sales_increments"
EXTRACT_LINES = "extract_lines"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by one field per keyword argument."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


def _build_commented_schema(**specs: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, (data_type, comment) in specs.items()
        ]
    )


# Schemas of the six source extracts, in load order. Column names keep the source systems' spelling.
BRONZE_SCHEMAS = {
    CUSTOMERS: columns(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_material_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Path of each extract, relative to the delivery directory.
EXTRACT_FILES = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/cust_az12.csv",
    LOCATIONS: "source_erp/loc_a101.csv",
    CATEGORIES: "source_erp/px_cat_g1v2.csv",
}

SOURCE_SCHEMAS = {
    **BRONZE_SCHEMAS,
    CUSTOMER_INCREMENTS: columns(BRONZE_SCHEMAS[CUSTOMERS], delivered_at=TIMESTAMP),
    PRODUCT_INCREMENTS: columns(BRONZE_SCHEMAS[PRODUCTS], delivered_at=TIMESTAMP),
    SALES_INCREMENTS: columns(BRONZE_SCHEMAS[SALES], delivered_at=TIMESTAMP),
    EXTRACT_LINES: columns(
        source_file=TEXT, chunk_no=BIGINT, line_no=BIGINT, line_text=TEXT
    ),
}

_CLEAN_SCHEMAS = {
    **BRONZE_SCHEMAS,
    PRODUCTS: columns(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}

SILVER_SCHEMAS = {
    table: columns(schema, **{LOAD_TIMESTAMP_COLUMN: TIMESTAMP})
    for table, schema in _CLEAN_SCHEMAS.items()
}

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: _build_commented_schema(
        customer_key=(
            BIGINT,
            "Position of the row in the dimension; sales point to it, and a reload may change it.",
        ),
        customer_id=(
            BIGINT,
            "The CRM's id; it repeats when the ERP holds several rows for the customer.",
        ),
        customer_number=(
            TEXT,
            "The number under which both the CRM and the ERP know the customer.",
        ),
        first_name=(
            TEXT,
            "Given name from the latest CRM record, without outer spaces.",
        ),
        last_name=(TEXT, "Surname from the latest CRM record, without outer spaces."),
        country=(
            TEXT,
            "Where the ERP says the customer lives; null when it has no location for them.",
        ),
        marital_status=(
            TEXT,
            "Single, Married, or n/a when the CRM's code is missing or unknown.",
        ),
        gender=(
            TEXT,
            "Female, Male or n/a; the CRM decides and the ERP fills its gaps.",
        ),
        birthdate=(
            DATE,
            "Day of birth from the ERP; null when it is missing or after the load date.",
        ),
        create_date=(DATE, "Day on which the latest CRM record was made."),
    ),
    DIM_PRODUCTS: _build_commented_schema(
        product_key=(
            BIGINT,
            "Position of the row in the dimension; sales point to it, and a reload may change it.",
        ),
        product_id=(BIGINT, "The CRM's id of the product's current version."),
        product_number=(TEXT, "The short key by which order lines name the product."),
        product_name=(TEXT, "What the CRM calls the product."),
        category_id=(
            TEXT,
            "Category code taken from the front of the CRM's full product key.",
        ),
        category=(
            TEXT,
            "Top level of the ERP's product hierarchy; null when it doesn't list the code.",
        ),
        sub_category=(TEXT, "Second level of the ERP's product hierarchy."),
        maintenance=(
            TEXT,
            "Yes when products of this kind need servicing, No when they don't, otherwise null.",
        ),
        product_cost=(INT, "Current cost of one unit; 0 when the CRM gives none."),
        product_line=(
            TEXT,
            "Mountain, Road, Touring, Other Sales, or n/a when the code is missing or unknown.",
        ),
        start_date=(DATE, "Day from which the current version applies."),
    ),
    FACT_SALES: _build_commented_schema(
        order_number=(
            TEXT,
            "The order that the line belongs to, spelled as the CRM delivered it.",
        ),
        product_key=(
            BIGINT,
            "Row of dim_products that was sold; null when no current product matches.",
        ),
        customer_key=(
            BIGINT,
            "Row of dim_customers that bought; null when the CRM doesn't know the buyer.",
        ),
        order_date=(DATE, "Day of ordering; null when the source value is no date."),
        shipping_date=(DATE, "Day of dispatch; null when the source value is no date."),
        due_date=(DATE, "Last day for payment; null when the source value is no date."),
        sales_amount=(
            BIGINT,
            "Revenue of the line, recomputed from quantity and price where they disagree with it.",
        ),
        sales_quantity=(INT, "Units on the line, as delivered."),
        sales_price=(
            BIGINT,
            "Price of one unit, derived from the amount where it was missing or not positive.",
        ),
    ),
}
