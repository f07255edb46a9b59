"""Parse JSON Lines orders under a declared layout.

Two entry points share one parser:

* :func:`read_json_orders` reads a directory of JSON Lines files (batch or
  streaming).
* :func:`parse_order_lines` parses a column of raw lines, such as the
  landed feed table, keeping each line's provenance columns.

Parsing is permissive and binds by name: a key of the wrong JSON type
nulls only that field, a line that is not one JSON object reads as a row
of NULLs, and undeclared keys are ignored. Blank lines give no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollkeep.sources.layout import (
    HEADER_FIELDS,
    ITEM_FIELDS,
    ITEMS_TYPE,
    LEGACY_ITEMS_KEY,
    ORDER_LAYOUT,
)

CORRUPT_COLUMN = "_corrupt_record"
REASON_MALFORMED = "malformed"
REASON_TYPE_MISMATCH = "type_mismatch"

PROVENANCE = ("file_name", "line_no")

# A file stream skips files much older than the newest one it has seen; late files must count too.
ANY_AGE = "36500d"


def read_json_orders(
    spark: SparkSession,
    path: str,
    layout: T.StructType | str = ORDER_LAYOUT,
    *,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of JSON Lines orders under a declared layout.

    Files are read as text and parsed like any other lines, since Spark's JSON
    reader takes numbers in quotes and text after an object.
    ``layout`` is a ``StructType`` or a DDL string; it is never inferred.
    With ``streaming=True`` the directory is watched and each new file is
    read once; ``files_per_batch`` caps the files taken per micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    if isinstance(layout, str):
        layout = T.StructType.fromDDL(layout)
    if streaming:
        reader = reader.option("maxFileAge", ANY_AGE)
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_order_lines(reader.text(path), line_col="value", keep=(), layout=layout)


def is_blank(line: Column) -> Column:
    """True for a missing, empty or all-white-space line."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


# JSON readers turn a number into text and quoted digits into money. The layout
# takes neither, so such a key is renamed in the text and its field stays NULL.
_WRONG_TYPE = (
    r'"(?:customer_fname|customer_lname|city|state)"(?=\s*:\s*(?!null\b)[^"\s])'
    r'|"(?:order_item_product_price|order_item_subtotal)"(?=\s*:\s*")'
)
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed(line: Column) -> Column:
    return F.regexp_replace(line, F.lit(_WRONG_TYPE), F.lit('"-"'))


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def _mistyped_at_its_place(line: Column) -> Column:
    """Whether a declared text or money field holds another type, for a line that :data:`_WRONG_TYPE` found a match in.

    The pattern finds the field's name anywhere, also under undeclared keys.
    """
    doc = F.try_parse_json(line)
    texts = [F.coalesce(~_json_type(doc, f"$.{name}").isin("STRING", "VOID"), F.lit(False))
             for name, kind in HEADER_FIELDS if isinstance(kind, T.StringType)]
    money = [name for name, kind in ITEM_FIELDS if isinstance(kind, T.DecimalType)]
    quoted = F.exists(
        F.coalesce(F.try_variant_get(doc, "$.line_items", "array<variant>"), F.array()),
        lambda item: reduce(Column.__or__, [F.coalesce(_json_type(item, f"$.{name}") == "STRING", F.lit(False)) for name in money]))
    # No document: a key stands twice in the line, and either value may count.
    return doc.isNull() | reduce(Column.__or__, texts) | quoted


def with_legacy_items(line: Column) -> Column:
    """The line with its legacy ``line_iems`` key named ``line_items``, unless it has that key too."""
    legacy = line.contains(f'"{LEGACY_ITEMS_KEY}"') & ~F.array_contains(F.json_object_keys(line), "line_items")
    return F.when(legacy, F.regexp_replace(line, rf'"{LEGACY_ITEMS_KEY}"(\s*:)', '"line_items"$1')).otherwise(line)


def _parse(line: Column, layout: T.StructType) -> Column:
    """Parse a line inside a frame that only one whole JSON object fits.

    A reader stops at the end of the first object and keeps what it read
    before an error. In the frame, text after the object or a cut-off object
    breaks the array or hides the mark behind it.
    """
    frame = T.StructType([
        T.StructField("o", T.ArrayType(layout)), T.StructField("end", T.BooleanType()),
        T.StructField(CORRUPT_COLUMN, T.StringType())])
    return F.from_json(F.concat(F.lit('{"o":['), line, F.lit('],"end":true}')), frame, _STRICT)


def _order(parsed: str) -> Column:
    """The parsed order, or NULL if the line is not one JSON object."""
    return F.when(F.col(f"{parsed}.end") & (F.size(f"{parsed}.o") == 1), F.get(f"{parsed}.o", 0))


def parse_order_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    keep: Sequence[str] = PROVENANCE,
    layout: T.StructType = ORDER_LAYOUT,
    legacy_alias: bool = False,
    legacy_flag: str | None = None,
) -> DataFrame:
    """Parse each non-blank line into one order row under ``layout``.

    The result has the ``keep`` columns followed by the layout's fields.
    With ``legacy_alias=True`` a line without a ``line_items`` key reads its
    items from the legacy ``line_iems`` key under the same rules; when a
    line has both keys, ``line_items`` wins; ``legacy_flag`` names an extra
    boolean column that is true where the legacy key supplied the items.
    Works on batch and streaming input alike.
    """
    parse_layout = layout
    if legacy_alias:
        parse_layout = T.StructType(list(layout.fields) + [T.StructField(LEGACY_ITEMS_KEY, ITEMS_TYPE)])
    line = F.col(line_col)
    parsed = lines.where(~is_blank(line)).select(
        *keep, line.alias("__line"), _parse(_typed(line), parse_layout).alias("__p")
    ).select(*keep, "__line", _order("__p").alias("__o"))
    fields = [F.col(f"__o.{f.name}").alias(f.name) for f in layout.fields]
    if legacy_alias:
        fields = [
            _alias_items(F.col("__line")).alias("line_items") if f.name == "line_items" else F.col(f"__o.{f.name}").alias(f.name)
            for f in layout.fields
        ]
        if legacy_flag:
            fields.append(_legacy_used(F.col("__line")).alias(legacy_flag))
    return parsed.select(*keep, *fields)


def rows_where(parsed: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """``columns`` of the rows of parsed text that meet a ``condition`` on it.

    The optimizer moves a plain filter below the parse, where each field it
    names parses every line once more.
    """
    return parsed.select(F.explode(F.when(condition, F.array(F.struct(*columns)))).alias("__row")).select("__row.*")


def _legacy_used(line: Column) -> Column:
    primary = F.col("__o.line_items")
    legacy = F.col(f"__o.{LEGACY_ITEMS_KEY}")
    # Only lines with a NULL primary value and a legacy array need the key
    # check; when() evaluates lazily, so the extra scan of the text touches
    # only those lines.
    return F.when(
        primary.isNull() & legacy.isNotNull(),
        ~F.array_contains(F.json_object_keys(line), "line_items"),
    ).otherwise(F.lit(False))


def _alias_items(line: Column) -> Column:
    return F.when(_legacy_used(line), F.col(f"__o.{LEGACY_ITEMS_KEY}")).otherwise(F.col("__o.line_items"))


def classify_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    keep: Sequence[str] = PROVENANCE,
    layout: T.StructType = ORDER_LAYOUT,
    legacy_alias: bool = False,
) -> DataFrame:
    """Parse non-blank lines and label each one good or bad.

    Returns ``keep``, the layout's fields, ``raw`` (the line as stored) and
    ``reason``: NULL for a good line, ``malformed`` for a line that is not
    one JSON object, ``type_mismatch`` for a well-formed object in which
    some declared field, item fields included, holds a value of the wrong
    JSON type. Absent keys, undeclared keys and JSON null are not bad.
    One parse serves both the values and the label. With ``legacy_alias=True``
    the legacy key stands for an absent ``line_items`` in both.
    """
    line = F.col(line_col)
    read = with_legacy_items(line) if legacy_alias else line
    renamed = F.col("__typed") != F.col("__line")
    parsed = (
        lines.where(~is_blank(line)).select(*keep, line.alias("raw"), read.alias("__line"))
        .select("*", _typed(F.col("__line")).alias("__typed"))
        .select("*", _parse(F.col("__typed"), layout).alias("__p"))
        .select(*keep, "raw", _order("__p").alias("__o"),
                F.when(F.col(f"__p.{CORRUPT_COLUMN}").isNotNull(), True)
                .when(renamed, _mistyped_at_its_place(F.col("__line"))).otherwise(False).alias("__mistyped")))
    reason = F.when(F.col("__o").isNull(), REASON_MALFORMED).when(F.col("__mistyped"), REASON_TYPE_MISMATCH)
    return parsed.select(*keep, *[F.col(f"__o.{f.name}").alias(f.name) for f in layout.fields], "raw", reason.alias("reason"))


# Just enough of the layout to count a line's items.
_ITEM_COUNT_LAYOUT = T.StructType([
    T.StructField("line_items", T.ArrayType(T.StructType([T.StructField("order_item_id", T.LongType())]))),
])


def with_line_shape(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``malformed`` and ``n_items`` for each raw line.

    ``malformed`` marks a non-blank line that is not one JSON object;
    ``n_items`` is the number of line items the line yields under the
    declared layout (0 for blank and malformed lines and for NULL, empty
    or mistyped arrays). One light parse reads only the item array.
    """
    line = F.col(line_col)
    shaped = lines.withColumn("blank", is_blank(line)).withColumn(
        "__parsed", F.when(~F.col("blank"), _parse(line, _ITEM_COUNT_LAYOUT))
    ).withColumn("__shape", _order("__parsed"))
    malformed = ~F.col("blank") & F.col("__shape").isNull()
    items = F.col("__shape.line_items")
    n_items = F.when(~F.col("blank") & ~F.col("malformed") & items.isNotNull(), F.size(items)).otherwise(F.lit(0))
    return shaped.withColumn("malformed", malformed).withColumn("n_items", n_items.cast("bigint")).drop("__parsed", "__shape")
