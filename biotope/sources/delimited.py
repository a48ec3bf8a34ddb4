"""Headerless, comma-separated, fully quoted text deliveries.

A delivery line is split into named string fields by an external column
list. A field is either enclosed in double quotes, where commas are data and
a doubled quote stands for one quote, or bare text without quotes or commas.
A line that does not match that grammar, or has another field count, does not
parse. Everything is a JVM-side expression over the line column, so parsing
runs inside whole-stage code generation and scales with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: a quoted run (doubled quotes allowed) or bare text. It never gives
# characters back, so a field of any length takes linear time and no stack.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole line made of fields separated by commas.
LINE = rf"^{FIELD}(?:,{FIELD})*+$"
# With a comma put before the line, each field follows one.
NEXT_FIELD = rf",({FIELD})"


def column_order(columns: DataFrame) -> list[str]:
    """Field names in position order from a ``(position, column_name)``
    table; the list is small (one row per field) and read once."""
    rows = columns.select("position", "column_name").orderBy("position").collect()
    names = [r.column_name for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("column list names a field twice")
    return names


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of unquoted field texts, or NULL when the line breaks the
    grammar."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_FIELD), F.lit(1))
    return F.when(line.rlike(LINE), F.transform(parts, _unquote))


def parse_lines(lines: DataFrame, names: Sequence[str], line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``keep`` columns, ``_fields`` (the split array or NULL) and
    ``_parsed`` (true when the line has exactly ``len(names)`` fields)."""
    fields = split_fields(F.col(line_col))
    # the split is produced by a one-element generator so it runs once per
    # line: a plain projection would be inlined into every field reference
    # by the optimizer and re-split the line for each one
    out = lines.select(*keep, F.explode(F.array(fields)).alias("_fields"))
    return out.withColumn("_parsed", F.coalesce(F.size("_fields") == len(names), F.lit(False)))


def named_fields(parsed: DataFrame, names: Sequence[str], keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Parsed lines as one string column per field name."""
    return parsed.where("_parsed").select(*keep, *[F.col("_fields")[i].alias(n) for i, n in enumerate(names)])


def read_delimited(lines: DataFrame, columns: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Lines that parse into exactly the listed fields, as named strings."""
    names = column_order(columns)
    return named_fields(parse_lines(lines, names, line_col, keep), names, keep)
