"""Which keys and value types JSON lines really carry, against a declared layout.

A layout hides what it doesn't name: a misspelt key reads as NULL and
nothing fails. The profile walks every value of every line as a Variant,
whatever its shape, and says which paths the layout lacks and where a
value has another type than declared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollkeep.workdir import new_work_dir

# Levels of nesting that one pass over the lines takes in; deeper values go on to another pass.
LEVELS = 3
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def json_type(value: Column) -> Column:
    """The JSON type of a Variant: object, array, string, number, boolean or null."""
    kind = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), kind), F.lit("number"))


def declared_types(layout: T.DataType, path: str = "") -> dict[str, str]:
    """Path -> JSON type of every field and array element of a layout."""
    if isinstance(layout, T.StructType):
        own, inner = "object", [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in layout.fields]
    elif isinstance(layout, T.ArrayType):
        own, inner = "array", [(f"{path}[]", layout.elementType)]
    else:
        own, inner = {T.StringType: "string", T.BooleanType: "boolean"}.get(type(layout), "number"), []
    found = {path: own} if path else {}
    return reduce(lambda all_, below: all_ | declared_types(below[1], below[0]), inner, found)


def _children(node: Column) -> Column:
    """(path, value) of what an object or array holds; empty for any other value."""
    def in_object(entry: Column) -> Column:
        path = F.when(node["path"] == "", entry["key"]).otherwise(F.concat(node["path"], F.lit("."), entry["key"]))
        return F.struct(path.alias("path"), entry["value"].alias("value"))

    def in_array(element: Column) -> Column:
        return F.struct(F.concat(node["path"], F.lit("[]")).alias("path"), element.alias("value"))

    keyed = F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>"))
    listed = F.try_variant_get(node["value"], "$", "array<variant>")
    return F.coalesce(F.transform(keyed, in_object), F.transform(listed, in_array), F.array())


def _typed(node: Column) -> Column:
    return F.struct(node["path"].alias("path"), json_type(node["value"]).alias("json_type"))


def _walk(nodes: DataFrame) -> DataFrame:
    """Go LEVELS down from ``nodes``: ``found`` has the distinct paths and types, ``rest`` what lies deeper."""
    found = []
    for level in range(LEVELS):
        nodes = nodes.withColumn("nodes", F.flatten(F.transform("nodes", _children))).withColumn(
            f"found{level}", F.array_distinct(F.transform("nodes", _typed)))
        found.append(f"found{level}")
    deeper = F.filter("nodes", lambda node: F.size(_children(node)) > 0)
    rest = F.transform(deeper, lambda node: F.struct(node["path"].alias("path"), F.to_json(node["value"]).alias("json")))
    return nodes.select("file_name", "line_no", "landed_at", F.array_distinct(F.concat(*found)).alias("found"), rest.alias("rest"))


def key_profile(lines: DataFrame, layout: T.StructType) -> DataFrame:
    """One row per path and JSON type found in ``lines`` (file_name, line_no, landed_at, line).

    A path joins the keys that lead to a value by dots, with [] after a key for
    the elements of its array. Lines that are not one complete JSON object
    are left out. ``status`` is undeclared, declared or wrong_type; null fits any
    declared path. Every line is read once, and again only if it nests
    deeper than ``LEVELS``.
    """
    spark = lines.sparkSession
    place = ["file_name", "line_no", "landed_at"]

    def as_nodes(rows: DataFrame, nodes: Column) -> DataFrame:
        # The setting counts when the expression is made; the session keeps its own.
        before = spark.conf.get(DUPLICATE_KEYS)
        spark.conf.set(DUPLICATE_KEYS, "true")
        try:
            return rows.select(*place, nodes.alias("nodes"))
        finally:
            spark.conf.set(DUPLICATE_KEYS, before)

    # In brackets, text after the object makes a second element or breaks the array.
    framed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]"))), "$", "array<variant>")
    root = F.transform(framed, lambda value: F.struct(F.lit("").alias("path"), value.alias("value")))
    nodes = as_nodes(lines, root).where((F.size("nodes") == 1) & (json_type(F.col("nodes")[0]["value"]) == "object"))
    passes = []
    while True:
        path = new_work_dir(spark, "key-profile")
        _walk(nodes).write.parquet(path)
        passes.append(spark.read.parquet(path))
        deeper = passes[-1].where(F.size("rest") > 0)
        if deeper.isEmpty():
            break
        nodes = as_nodes(deeper, F.transform("rest", lambda r: F.struct(r["path"].alias("path"), F.try_parse_json(r["json"]).alias("value"))))
    found = reduce(DataFrame.unionByName, passes).select(*place, F.explode("found").alias("f")).select(*place, "f.*")
    if len(passes) > 1:
        # A key with a dot can give a line the same path on two depths.
        found = found.distinct()
    per_file = found.groupBy("path", "json_type", "file_name").agg(
        F.count("*").alias("lines"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    declared = declared_types(layout)
    expected = F.element_at(F.create_map(*[F.lit(x) for pair in declared.items() for x in pair]), F.col("path"))
    status = F.when(expected.isNull(), "undeclared").when(F.col("json_type").isin("null") | (F.col("json_type") == expected), "declared")
    return per_file.groupBy("path", "json_type").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("files"),
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"),
    ).withColumn("status", status.otherwise("wrong_type"))
