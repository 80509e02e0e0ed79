"""Column expressions: landed-text coercion and the business measures."""

from lakemart.functions.coerce import (
    coerce,
    coerce_date,
    coerce_double,
    coerce_integer,
    coerce_string,
    coerce_timestamp,
)
from lakemart.functions.measures import (
    MONEY,
    days_between,
    line_revenue,
    money,
    month_bucket,
)

__all__ = [
    "MONEY",
    "coerce",
    "coerce_date",
    "coerce_double",
    "coerce_integer",
    "coerce_string",
    "coerce_timestamp",
    "days_between",
    "line_revenue",
    "money",
    "month_bucket",
]
