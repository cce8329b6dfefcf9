"""Raw usage files kept as text: one row per delivery, with the whole CSV file in a column.

Files are split into lines, and each line into fields, by Spark's own functions.  Lines are spread
over all tasks before their fields are read, so one long file does not keep a single task busy.
Fields bind by header name.  Numbers count by value, so 97, 97.0 and 9.7e1 are equal.

Defined cases: blank lines and a leading byte-order mark are ignored; a file without any line has no
rows; of a header name that occurs twice, the first column counts; empty fields are NULL; text is
kept as written, spaces included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.rules import label_readable, parse_label
from callsift.schemas import DATA_TYPES, FILE_COLUMNS, NAME_TO_HEADER

# A field after its comma: quoted up to the closing quote, or else up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each source path, by landing time and then delivery id.

    Only the ids meet in the shuffle; the files' text stays where it is read."""
    order = F.struct("landed_at", "delivery_id")
    latest = deliveries.groupBy("source_path").agg(F.max(order).alias("latest")).select("source_path", "latest.*")
    return deliveries.join(latest, ["source_path", "landed_at", "delivery_id"], "left_semi")


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def field_value(field: Column) -> Column:
    """A field without its quotes; NULL if empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(_quoted(field), inner).otherwise(field), F.lit(""))


def _quoted(field: Column) -> Column:
    return field.startswith('"') & field.endswith('"') & (F.length(field) > 1)


def _open_quote(field: Column) -> Column:
    return field.startswith('"') & ~field.rlike(r'^"[^"]*+(?:""[^"]*+)*+"$')


def _lines(content: Column) -> Column:
    """The lines of a file that are not blank, without their ends and a leading byte-order mark."""
    text = F.regexp_replace(content, "^\ufeff", "")
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, "\r$", "")), lambda x: F.trim(x) != "")


def file_lines(deliveries: DataFrame) -> DataFrame:
    """(source_path, batch_date, header, line): each data line with its file's header names."""
    files = deliveries.select(*FILE_COLUMNS, _once(_lines(F.col("content"))).alias("lines"))
    header = F.transform(csv_fields(F.get("lines", F.lit(0))), field_value)
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1)))
    # The header is read before the lines are spread: else each line would carry its whole file along.
    rows = files.select(*FILE_COLUMNS, header.alias("header"), data.alias("data")).select(*FILE_COLUMNS, "header", F.explode("data").alias("line"))
    return rows.hint("rebalance")


def _once(value: Column) -> Column:
    """The value as a generated column, so that the optimizer never copies its expression into the
    many places that use it."""
    return F.explode(F.array(value))


def _number(text: Column, kind: T.DataType) -> Column:
    """The number in a text, NULL if it is none or does not fit the type."""
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if isinstance(kind, T.IntegerType):
        return F.when((value == F.floor(value)) & value.between(-(2**31), 2**31 - 1), value.cast("int"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed usage rows with their line and `reason`, why a line cannot be read (NULL if it can).

    Reasons, the first that applies: open_quote, field_count, bad_number, bad_label."""
    fields = lines.select(*FILE_COLUMNS, "line", "header", _once(csv_fields(F.col("line"))).alias("fields"))
    places = F.array(*(F.array_position("header", F.lit(header)).cast("int") for header in NAME_TO_HEADER.values()))
    bound = F.transform(places, lambda at: F.when(at > 0, F.try_element_at(F.col("fields"), at)))
    uneven, open_ = F.size("fields") != F.size("header"), F.exists("fields", _open_quote)
    cells = fields.select(*FILE_COLUMNS, "line", uneven.alias("uneven"), open_.alias("open"), _once(F.transform(bound, field_value)).alias("cells"))
    values, unreadable = {}, []
    for place, (name, kind) in enumerate(DATA_TYPES.items()):
        text = F.col("cells")[place]
        if isinstance(kind, T.StringType):
            values[name] = text
        elif isinstance(kind, T.BooleanType):
            values[name] = parse_label(text)
        else:
            values[name] = _number(text, kind)
            unreadable.append(text.isNotNull() & values[name].isNull())
    reason = (
        F.when(F.col("open"), "open_quote")
        .when(F.col("uneven"), "field_count")
        .when(reduce(Column.__or__, unreadable), "bad_number")
        .when(~label_readable(F.col("cells")[list(DATA_TYPES).index("is_fraud")]), "bad_label")
    )
    return cells.select(*FILE_COLUMNS, *(v.alias(n) for n, v in values.items()), "line", reason.alias("reason"))


def infer_schemas(deliveries: DataFrame) -> DataFrame:
    """(source_path, position, column_name, inferred_type) for each header column of the files.

    The type is the first of int, bigint, double and boolean that fits all values of the column, else
    string.  One pass reads every line of every file; per column only the fits are kept."""
    first = _lines(F.col("content"))
    headers = deliveries.select("source_path", F.posexplode(F.transform(csv_fields(F.get(first, F.lit(0))), field_value)).alias("place", "column_name"))
    cells = file_lines(deliveries).select("source_path", F.posexplode(F.transform(csv_fields(F.col("line")), field_value)).alias("place", "value"))
    value, whole = F.col("value"), F.col("value").rlike(_WHOLE)
    fits = {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_NUMBER),
        "boolean": F.lower(value).isin("true", "false"),
    }
    found = cells.where("value is not null").groupBy("source_path", "place").agg(*(F.bool_and(fit).alias(f"fits_{name}") for name, fit in fits.items()))
    kind = reduce(lambda chosen, name: chosen.when(F.col(f"fits_{name}"), name), list(fits)[1:], F.when(F.col("fits_int"), "int")).otherwise("string")
    return headers.join(found, ["source_path", "place"], "left").select(
        "source_path", (F.col("place") + 1).alias("position"), F.coalesce("column_name", F.lit("")).alias("column_name"), kind.alias("inferred_type")
    )


def read_inferred(deliveries: DataFrame, source_path: str) -> DataFrame:
    """The rows of one file under its own header names, with the inferred types.

    Surplus fields are dropped and missing ones are NULL."""
    chosen = latest_deliveries(deliveries.where(F.col("source_path") == source_path))
    columns = infer_schemas(chosen).orderBy("position").collect()
    fields = file_lines(chosen).select(F.transform(csv_fields(F.col("line")), field_value).alias("fields"))
    return fields.select(*(F.get("fields", F.lit(c.position - 1)).cast(c.inferred_type).alias(c.column_name) for c in columns))
