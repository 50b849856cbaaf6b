"""Price text to a number.

Prices arrive formatted for display (``4,99€``, ``$4.99``). Dollars and euros are mixed
and never converted; anything that is not a plain decimal after cleaning is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned price must be digits with an optional fractional part.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
PRICE_DECIMAL = "decimal(18,2)"


def clean_price_text(price: Column) -> Column:
    """Delete '$' and '€', turn ',' into '.', trim outer spaces."""
    return F.trim(F.translate(price, ",$€", "."))


def parse_price(price: Column) -> Column:
    """The price value as ``decimal(18,2)``; NULL for 'Free', '£4.99', '1.234,56€', ..."""
    text = clean_price_text(price)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(PRICE_DECIMAL))


def price_value(price: Column) -> Column:
    """The price value as a double (exact to the cent), as reports show it."""
    return parse_price(price).cast("double")


def price_format(price: Column) -> Column:
    """How a price text is written: none, free, euro, dollar or other."""
    value = parse_price(price)
    return (
        F.when(price.isNull(), F.lit("none"))
        .when(price == F.lit("Free"), F.lit("free"))
        .when(price.endswith(F.lit("€")) & value.isNotNull(), F.lit("euro"))
        .when(price.startswith(F.lit("$")) & value.isNotNull(), F.lit("dollar"))
        .otherwise(F.lit("other"))
    )
