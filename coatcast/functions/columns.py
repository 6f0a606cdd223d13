"""Column expressions for variant ids, trait names, file names and text fields."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from coatcast.settings import GENOME_BUILD, LABEL_PREFIX, LABEL_SUFFIX

# Accepted p-value format: digits, then an optional fraction and an optional exponent.
_P_VALUE_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

MICROS_PER_DAY = 86_400_000_000


def canonical_variant_id() -> Column:
    """Build a variant id from its locus and alleles, such as ``7:1500[canFam4]A,G``."""
    return expr(
        f"concat(chrom, ':', string(pos), '[{GENOME_BUILD}]', ref_allele, ',', alt_allele)"
    )


def is_biallelic_snp() -> Column:
    """Check that both alleles are a single character, which excludes indels and multiallelic sites."""
    return expr("length(ref_allele) = 1 AND length(alt_allele) = 1")


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide ``column`` by ``divisor``, using integer arithmetic so that very large positions stay exact."""
    return expr(f"({column} - pmod({column}, {divisor}L)) div {divisor}L")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(f"unix_micros({timestamp_col})", MICROS_PER_DAY).cast("int")
    )


def label_column(trait: str) -> str:
    """Return a trait's label column name, as used in phenotype sheets and file names."""
    return f"{LABEL_PREFIX}{trait}{LABEL_SUFFIX}"


def extract_trait_name(label_name: Column | str) -> Column:
    """Extract the short trait name from a label column name or question name."""
    return replace(replace(label_name, lit(LABEL_PREFIX)), lit(LABEL_SUFFIX))


def extract_from_file_name(pattern: str) -> Column:
    """Extract the first capture group from the file name in ``file_path``; null unless the whole name matches."""
    file_name = substring_index("file_path", "/", -1)
    return get(regexp_extract_all(file_name, lit(rf"(?s)\A{pattern}\z"), 1), 0)


def parse_bounded_double(text: Column, max_value: float = sys.float_info.max) -> Column:
    """Parse text as a double; null if it does not match the p-value format or exceeds ``max_value``."""
    value = text.try_cast("double")
    return when(text.rlike(_P_VALUE_PATTERN) & (value <= max_value), value)


def parse_p_value(text: Column) -> Column:
    """Parse text as a p-value; null unless it is an unsigned number no greater than 1."""
    return parse_bounded_double(text, 1)


def parse_bigint(text: Column, max_digits: int) -> Column:
    """Parse text as a bigint; null unless it consists of 1 to ``max_digits`` ASCII digits."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def blank_separated_fields(line: Column | str) -> Column:
    """Split a line into fields on runs of spaces, tabs and carriage returns."""
    return regexp_extract_all(line, lit(r"[^ \t\r]+"), 0)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes and a trailing carriage return.

    All quotes are stripped from the fields, so the quote character is safe to use as a temporary delimiter.
    """
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    segments = transform(
        split(text, '"'),
        lambda segment, index: when(
            index % 2 == 0, translate(segment, ",", '"')
        ).otherwise(segment),
    )
    return when(line.contains('"'), split(concat_ws("", segments), '"')).otherwise(
        split(text, ",")
    )


def quote_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting and escaping it only when required."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def collect_sorted(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``. Use only for groups of bounded size."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("element"))))[
        "element"
    ]
