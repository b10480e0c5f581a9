"""Column expressions for parsing CSV records.

Fields are comma-separated and may be double-quoted. Embedded quotes are escaped by doubling, and
a quote inside an unquoted field is a literal character. Spark's ``from_csv`` is unsuitable: it
needs the column count in advance and cannot distinguish an empty last field from a missing one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|{_UNQUOTED_FIELD})'
_CLOSED_FIELD = rf'(?:"{_QUOTED_BODY}"[^,]*+|{_UNQUOTED_FIELD})'


def strip_line_ending(line: Column) -> Column:
    """Remove trailing carriage returns from a line."""
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def is_well_quoted(record: Column) -> Column:
    """Check whether every field that starts with a quote ends with its closing quote."""
    return ~record.contains('"') | matches(record, f"{_FIELD}(?:,{_FIELD})*+")


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a quoted field is still open at the end of the line."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    is_open = matches(text, f'(?:{_CLOSED_FIELD},)*+"{_QUOTED_BODY}')
    return F.when(line.contains('"'), is_open).otherwise(starts_in_quotes)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CLOSED_FIELD}),")
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its embedded quotes."""
    body = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header record into an ordered array of column names."""
    return F.transform(split_fields(header), unquote)
