"""Table registry: the typed schema of each source table and the published marts.

The registry is what curation binds landed text to. Integer keys stay 64-bit,
quantities stay 32-bit, money becomes double in the curated zone (the published
format) and is summed as an exact decimal by the marts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source table name -> name used in the landing zone, the curated zone and the catalog.
ZONE_NAMES = {
    "productlines": "productlines",
    "offices": "offices",
    "employees": "employees",
    "customers": "customers",
    "products": "products",
    "order_headers": "orders",
    "orderdetails": "orderdetails",
    "payments": "payments",
}

# The eight source tables in the order the pipeline processes them.
SOURCE_TABLES = tuple(ZONE_NAMES)


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, name TYPE"`` using the simple types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Curated (registry) schemas, in source column order.
REGISTRY: dict[str, T.StructType] = {
    "productlines": _schema(
        "productLine STRING, textDescription STRING, htmlDescription STRING, image STRING"
    ),
    "offices": _schema(
        "officeCode STRING, city STRING, phone STRING, addressLine1 STRING, addressLine2 STRING, "
        "state STRING, country STRING, postalCode STRING, territory STRING"
    ),
    "employees": _schema(
        "employeeNumber BIGINT, lastName STRING, firstName STRING, extension STRING, email STRING, "
        "officeCode STRING, reportsTo BIGINT, jobTitle STRING"
    ),
    "customers": _schema(
        "customerNumber BIGINT, customerName STRING, contactLastName STRING, contactFirstName STRING, "
        "phone STRING, addressLine1 STRING, addressLine2 STRING, city STRING, state STRING, "
        "postalCode STRING, country STRING, salesRepEmployeeNumber BIGINT, creditLimit DOUBLE"
    ),
    "products": _schema(
        "productCode STRING, productName STRING, productLine STRING, productScale STRING, "
        "productVendor STRING, productDescription STRING, quantityInStock INT, buyPrice DOUBLE, "
        "MSRP DOUBLE"
    ),
    "order_headers": _schema(
        "orderNumber BIGINT, orderDate DATE, requiredDate DATE, shippedDate DATE, status STRING, "
        "comments STRING, customerNumber BIGINT"
    ),
    "orderdetails": _schema(
        "orderNumber BIGINT, productCode STRING, quantityOrdered INT, priceEach DOUBLE, "
        "orderLineNumber INT"
    ),
    "payments": _schema(
        "customerNumber BIGINT, checkNumber STRING, paymentDate DATE, amount DOUBLE"
    ),
}

# Lineage columns appended by curation.
LINEAGE = _schema("ingest_ts TIMESTAMP, source STRING")

# Declared primary keys of the source tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customerNumber",),
    "employees": ("employeeNumber",),
    "offices": ("officeCode",),
    "order_headers": ("orderNumber",),
    "orderdetails": ("orderNumber", "productCode"),
    "payments": ("customerNumber", "checkNumber"),
    "productlines": ("productLine",),
    "products": ("productCode",),
}

# Declared references: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("payments", "customerNumber", "customers", "customerNumber"),
    ("order_headers", "customerNumber", "customers", "customerNumber"),
    ("orderdetails", "orderNumber", "order_headers", "orderNumber"),
    ("orderdetails", "productCode", "products", "productCode"),
    ("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ("employees", "reportsTo", "employees", "employeeNumber"),
    ("employees", "officeCode", "offices", "officeCode"),
    ("products", "productLine", "productlines", "productLine"),
)

# Published (SQL-visible) columns of the five marts.
MART_COLUMNS: dict[str, T.StructType] = {
    "sales_by_country": _schema("country STRING, total_sales DOUBLE"),
    "monthly_revenue": _schema("year_month STRING, monthly_revenue DOUBLE"),
    "clv": _schema("customerNumber BIGINT, customer_lifetime_value DOUBLE"),
    "product_perf": _schema("productCode STRING, productName STRING, total_revenue DOUBLE"),
    "order_fulfillment": _schema(
        "orderNumber BIGINT, orderDate DATE, requiredDate DATE, shippedDate DATE, status STRING, "
        "comments STRING, customerNumber BIGINT, fulfillment_days INT"
    ),
}

# The measure column of each mart, used for totals and reconciliation.
MART_MEASURES = {
    "sales_by_country": "total_sales",
    "monthly_revenue": "monthly_revenue",
    "clv": "customer_lifetime_value",
    "product_perf": "total_revenue",
    "order_fulfillment": "fulfillment_days",
}

MARTS = tuple(MART_COLUMNS)

# Records per landed CSV file. A multi-line CSV file is read by one task, so
# tables with long text (descriptions, comments) get fewer records per file.
LANDING_RECORDS_PER_FILE = {
    "productlines": 1_000,
    "products": 20_000,
    "order_headers": 100_000,
    "customers": 200_000,
}
DEFAULT_RECORDS_PER_FILE = 250_000


def zone_name(table: str) -> str:
    """Name of a source table in the landing and curated zones and in the catalog."""
    return ZONE_NAMES.get(table, table)


def numeric_columns(table: str) -> list[str]:
    """Registry columns that curation fills with 0 when the landed text is not a number."""
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType)
    return [f.name for f in REGISTRY[table].fields if isinstance(f.dataType, numeric)]
