"""SQL UDF equivalents of the column expressions, for use in ``spark.sql`` queries.

They are defined in SQL, so Spark inlines them into the calling query and no Python worker runs.
Each returns the same result as the column expression of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from epitally.functions.numbers import RATE_BASE


class SqlFunction(NamedTuple):
    """The parts of a ``CREATE FUNCTION`` statement."""

    parameters: str
    returns: str
    comment: str
    body: str


def _parse_month_day_year_sql(prefix: str, separator: str) -> str:
    month_day = f"^{prefix}([0-9]{{1,2}}){separator}([0-9]{{1,2}}){separator}"
    long_pattern = rf"{month_day}((?!0000)[0-9]{{4}})\z"
    short_pattern = rf"{month_day}([0-9]{{2}})\z"
    return f"""try_cast(CASE
        WHEN text RLIKE r'{long_pattern}' THEN regexp_replace(text, r'{long_pattern}', '$3-$1-$2')
        WHEN text RLIKE r'{short_pattern}' THEN regexp_replace(text, r'{short_pattern}', '20$3-$1-$2')
        END AS date)"""


# The accumulator holds the current convergent h/k, its remainder and the previous convergent.
# It stops updating once the remainder is within tolerance.
_ONE_IN_N = """
    aggregate(
        sequence(0, int(ceil(log((1 + sqrt(5)) / 2, greatest(1 / tolerance, 1)) / 2))),
        named_struct(
            'h', floor(share), 'k', 1L, 'last_h', 1L, 'last_k', 0L, 'rest', share - floor(share)),
        (c, step) -> if(c.rest <= tolerance * c.k * c.k, c, named_struct(
            'h', try_add(try_multiply(floor(try_divide(1D, c.rest)), c.h), c.last_h),
            'k', try_add(try_multiply(floor(try_divide(1D, c.rest)), c.k), c.last_k),
            'last_h', c.h,
            'last_k', c.k,
            'rest', try_divide(1D, c.rest) - floor(try_divide(1D, c.rest)))),
        c -> if(c.rest <= tolerance * c.k * c.k, concat(c.h, ' in ', c.k, ' ', noun), NULL))"""

FUNCTIONS = {
    "per_capita": SqlFunction(
        f"value double, population double, base double DEFAULT {RATE_BASE}",
        "double",
        "The rate per so many residents; null when the population is null or 0.",
        "try_divide(value, population) * base",
    ),
    "percent_to_fraction": SqlFunction(
        "percent double",
        "double",
        "From the 0 to 100 scale to the 0 to 1 scale.",
        "percent / 100",
    ),
    "safe_ratio": SqlFunction(
        "numerator double, denominator double",
        "double",
        "A quotient that is null when the denominator is 0 or the result is not a number.",
        "nanvl(try_divide(numerator, denominator), NULL)",
    ),
    "add_measures": SqlFunction(
        "one bigint, other bigint",
        "bigint",
        "The sum of two counts; null if either is, or if it overflows.",
        "try_add(one, other)",
    ),
    "slugify": SqlFunction(
        "name string",
        "string",
        "The key of a place: lower case, no dots or apostrophes, and underscores for spaces.",
        r"translate(lower(name), ' .\'', '_')",
    ),
    "age_band_label": SqlFunction(
        "name string",
        "string",
        "The label of an age column, such as 0-9 or 80+.",
        "replace(replace(substr(name, length('age_') + 1), '_to_', '-'), 'plus', '+')",
    ),
    "recode": SqlFunction(
        "value string, labels map<string, string>",
        "string",
        "The label of a listed value; any other value passes through.",
        "coalesce(try_element_at(labels, value), value)",
    ),
    "parse_date": SqlFunction(
        "text string",
        "date",
        "The UTC day of epoch milliseconds, or the date of ISO or month/day/year text.",
        rf"""CASE WHEN text RLIKE r'^[0-9]+\z' THEN if(
                      try_cast(text AS bigint) div 86400000 <= unix_date(DATE '9999-12-31'),
                      date_from_unix_date(try_cast(try_cast(text AS bigint) div 86400000 AS int)),
                      NULL)
                  WHEN text RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'
                  THEN try_cast(text AS date)
                  ELSE {_parse_month_day_year_sql("", "/")} END""",
    ),
    "date_from_header": SqlFunction(
        "text string",
        "date",
        "The month_day_year that ends a clean name.",
        _parse_month_day_year_sql(".*?(?<![0-9])", "_"),
    ),
    "one_in_n": SqlFunction(
        "share double, tolerance double DEFAULT 0.01, noun string DEFAULT 'residents'",
        "string",
        "A share as h in k residents, by the first convergent that is close enough.",
        _ONE_IN_N,
    ),
    "format_thousands": SqlFunction(
        "value double",
        "string",
        "A number rounded half up, with its digits grouped by commas.",
        "format_number(round(value, 0), 0)",
    ),
}


def register_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register ``FUNCTIONS`` as temporary UDFs, or as persistent UDFs in ``database`` if given."""
    for name, function in FUNCTIONS.items():
        target = (
            f"FUNCTION {database}.{name}" if database else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(
            f"""CREATE OR REPLACE {target}({function.parameters}) RETURNS {function.returns}
                COMMENT '{function.comment}' RETURN {function.body}"""
        )
