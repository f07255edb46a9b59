"""Mend known faults of order producers in the text of JSON lines.

Three faults are mended: a key without quotes, a number in quotes, and a
single item object where the layout has an array. Only text outside of strings is
rewritten, and a line counts as mended only if it then fits the declared layout whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollkeep.sources.json_lines import classify_lines
from rollkeep.sources.layout import HEADER_FIELDS, ITEM_FIELDS, ORDER_LAYOUT, ORDER_LAYOUT_ITEMS_AS_STRUCT

# A string, or the text up to the next one. A quote without an end stands alone.
_PIECE = r'("(?:[^"\\]|\\.)*+"|[^"]++|")'
_BARE_KEY = r"([{,]\s*)([A-Za-z0-9_]+)(\s*:)"


def quote_keys(line: Column) -> Column:
    """Put quotes around keys that have none; strings stay as they are."""
    def mend(piece: Column) -> Column:
        return F.when(piece.startswith('"'), piece).otherwise(F.regexp_replace(piece, _BARE_KEY, '$1"$2"$3'))

    return F.array_join(F.transform(F.regexp_extract_all(line, F.lit(_PIECE), 1), mend), "")


def unquote_numbers(line: Column) -> Column:
    """Turn strings of plain digits in number fields into numbers, without their leading zeros."""
    for kind, decimals in ((T.LongType, ""), (T.DecimalType, r"(?:\.\d{1,2})?")):
        names = "|".join(name for name, declared in HEADER_FIELDS + ITEM_FIELDS if isinstance(declared, kind))
        line = F.regexp_replace(line, rf'("(?:{names})"\s*:\s*)"(-?)0*(\d+{decimals})"', "$1$2$3")
    return line


def mend_lines(lines: DataFrame, keep: Sequence[str], line_col: str = "raw") -> DataFrame:
    """Read bad lines after mending them: ``keep``, the order columns, ``raw`` and ``reason``.

    ``reason`` is NULL for a mended line, and otherwise says what is still wrong
    with it. A legacy items key stands for an absent ``line_items``.
    """
    line = F.col(line_col)
    text = lines.select(*keep, line.alias("__text"), unquote_numbers(quote_keys(line)).alias("__mended"))
    columns = [*keep, "__text", "__mended"]
    listed = classify_lines(text, line_col="__mended", keep=columns, legacy_alias=True).drop("raw")
    single = classify_lines(
        listed.select(*columns, F.struct(*ORDER_LAYOUT.fieldNames(), "reason").alias("__listed")),
        line_col="__mended", keep=[*columns, "__listed"], layout=ORDER_LAYOUT_ITEMS_AS_STRUCT, legacy_alias=True).drop("raw")
    # Without items, or with an array, the first reading holds; the second one reads a single object.
    as_single = F.col("__listed.reason").isNotNull() & F.col("reason").isNull() & F.col("line_items").isNotNull()
    values = {f.name: F.when(as_single, F.array(f.name) if f.name == "line_items" else F.col(f.name)).otherwise(F.col(f"__listed.{f.name}"))
              for f in ORDER_LAYOUT.fields}
    reason = F.when(~as_single, F.col("__listed.reason"))
    return single.select(*keep, *[value.alias(name) for name, value in values.items()], F.col("__text").alias("raw"), reason.alias("reason"))
