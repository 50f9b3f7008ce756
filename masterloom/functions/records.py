"""Column expressions for parsing RFC 4180 CSV records.

Spark's CSV reader requires the same column order in all files and tolerates malformed quoting.
These expressions are needed because uploads vary in column order and must be rejected if malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:{UNCLOSED_QUOTED_FIELD}"|[^",]*+)'

# A field and its trailing comma, anchored to the end of the previous match.
NEXT_FIELD = rf"\G({FIELD}),"


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    matched = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(NEXT_FIELD), 1)
    # Matching stops at the first malformed field, so the rejoined fields won't equal the line.
    validated = F.filter(
        F.array(matched), lambda fields: F.array_join(fields, ",") == line
    )
    unquoted = F.transform(F.get(validated, 0), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def is_complete_record(line: Column) -> Column:
    """Check whether the text is a well-formed record."""
    return line.rlike(rf"\A(?:{FIELD},)*+{FIELD}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return line.rlike(rf"\A(?:{FIELD},)*+{UNCLOSED_QUOTED_FIELD}\z")


def count_separators(line: Column) -> Column:
    """Count the commas outside quotes."""
    return F.length(F.regexp_replace(line, r'"[^"]*+"?|[^",]++', ""))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
