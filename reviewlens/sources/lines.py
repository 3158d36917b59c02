"""Parsers for exported text lines: rating triples, item labels and business JSON documents.

Each parser takes a DataFrame ``(seq BIGINT, line STRING)`` and returns the typed rows
plus a quarantine ``(seq, line, reason)`` of the lines it rejected.  All parsing is done
with JVM-side expressions (regular expressions, ``parse_json`` variants, ``from_json``),
so it runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.functions.text import is_blank

INT_MAX = 2147483647

# "user,item,rating[,anything]": digits, digits, decimal number; no spaces anywhere in the three fields.
RATING_LINE = r"\A([0-9]+),([0-9]+),([0-9]+(?:\.[0-9]+)?)(?:,(?s:.*))?\z"

# "item,name[,anything]" as one CSV record: the first field is digits (optionally quoted),
# the second either a quoted field with "" for a quote, or an unquoted field without quotes or commas.
# Possessive repeats need no stack, however long the name.
LABEL_LINE = r'\A(?:([0-9]+)|"([0-9]+)"),(?:"([^"]*+(?:""[^"]*+)*+)"|([^,"]*+))(?:,(?s:.*))?\z'


@dataclass
class Parsed:
    """Valid rows and the quarantine of rejected lines."""

    rows: DataFrame
    quarantine: DataFrame


def _bounded_int(digits: Column) -> Column:
    """Digits-only text to INT; null when it does not fit in 32 bits."""
    as_long = F.when(F.length(F.regexp_replace(digits, "^0+", "")) <= 10, digits.try_cast("bigint"))
    return F.when(as_long <= INT_MAX, as_long.cast("int"))


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """Typed (seq, user, item, rating) for every valid line; repeated lines give repeated rows."""
    line = F.col("line")
    user = _bounded_int(F.regexp_extract(line, RATING_LINE, 1))
    item = _bounded_int(F.regexp_extract(line, RATING_LINE, 2))
    matched = F.coalesce(line.rlike(RATING_LINE), F.lit(False))
    staged = lines.select(
        "seq",
        "line",
        matched.alias("_ok"),
        user.alias("user"),
        item.alias("item"),
        F.regexp_extract(line, RATING_LINE, 3).try_cast("double").alias("rating"),
    )
    valid = F.col("_ok") & F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull()
    rows = staged.filter(valid).select("seq", "user", "item", "rating")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(~F.col("_ok"), F.lit("not user,item,rating"))
        .otherwise(F.lit("id out of range"))
    )
    quarantine = staged.filter(~valid).select("seq", "line", reason.alias("reason"))
    return Parsed(rows, quarantine)


def first_line_per_pair(rows: DataFrame) -> DataFrame:
    """One rating per (user, item): the one from the lowest seq.

    ``min_by`` is a partial aggregate, so repeated lines collapse map-side before the shuffle.
    """
    return rows.groupBy("user", "item").agg(F.min_by("rating", "seq").alias("rating"))


def parse_label_lines(lines: DataFrame) -> Parsed:
    """(seq, item, name) for every valid CSV line; quoting and edge spaces are honoured."""
    line = F.col("line")
    matched = F.coalesce(line.rlike(LABEL_LINE), F.lit(False))
    quoted = F.regexp_extract(line, LABEL_LINE, 3)
    bare = F.regexp_extract(line, LABEL_LINE, 4)
    item_digits = F.concat(F.regexp_extract(line, LABEL_LINE, 1), F.regexp_extract(line, LABEL_LINE, 2))
    is_quoted = F.regexp_extract(line, r'^"?[0-9]+"?,(.)', 1) == F.lit('"')
    name = F.when(is_quoted, F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(bare)
    staged = lines.select(
        "seq",
        "line",
        matched.alias("_ok"),
        _bounded_int(item_digits).alias("item"),
        name.alias("name"),
    )
    valid = F.col("_ok") & F.col("item").isNotNull()
    rows = staged.filter(valid).select("seq", "item", "name")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(~F.col("_ok"), F.lit("not a CSV record item,name"))
        .otherwise(F.lit("item out of range"))
    )
    quarantine = staged.filter(~valid).select("seq", "line", reason.alias("reason"))
    return Parsed(rows, quarantine)


def first_label_per_item(rows: DataFrame) -> DataFrame:
    """One label per item: the line with the lowest seq."""
    return rows.groupBy("item").agg(F.min_by("name", "seq").alias("name"))


# Variant type names accepted for each kind of declared business field.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_STRING_ARRAY = ("ARRAY<STRING>", "ARRAY<VOID>", "ARRAY<VARIANT>")


def _type_ok(kind: Column, spark_type) -> Column:
    """True when the variant type name ``kind`` is acceptable for a declared field (null = absent)."""
    absent = kind.isNull() | (kind == F.lit("VOID"))
    if isinstance(spark_type, T.StringType):
        ok = kind == F.lit("STRING")
    elif isinstance(spark_type, T.DoubleType):
        ok = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    elif isinstance(spark_type, T.IntegerType):
        ok = kind.isin(*_INTEGRAL)
    else:
        ok = kind.isin(*_STRING_ARRAY)
    return absent | ok


def check_json_documents(
    lines: DataFrame,
    fields: list[tuple[str, T.DataType]],
    key: str,
    extras_col: str | None = "extras",
) -> DataFrame:
    """Typed documents from JSON lines against declared ``fields`` (no schema inference).

    Returns ``(seq, line, reason, <fields>, <extras_col>)`` for every line that is not blank.  Malformed
    JSON, non-objects, a missing or empty ``key`` and wrongly typed declared fields have a reason and
    their line, but no fields; valid documents have neither.  Undeclared top-level fields are kept in
    ``extras_col`` as a map of JSON text (strings unquoted), null when there are none.
    """
    declared = [n for n, _ in fields]
    # The parser stops behind the first value; within brackets and within braces, text behind it is an error.
    line = F.col("line")
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"line":'), line, F.lit("}"))
    ).isNotNull()
    doc = F.when(alone, F.try_parse_json(line))
    staged = lines.filter(F.col("line").isNotNull() & ~is_blank(F.col("line"))).select(
        "seq", "line", doc.alias("_doc")
    )
    d = F.col("_doc")
    kinds = {n: F.schema_of_variant(F.variant_get(d, f"$.{n}", "variant")) for n, _ in fields}
    bad_fields = F.array_compact(F.array(*[F.when(~_type_ok(kinds[n], t), F.lit(n)) for n, t in fields]))
    arrays_ok = F.lit(True)
    for n, t in fields:
        if isinstance(t, T.ArrayType):
            # ARRAY<VARIANT> is accepted above only if every element is a string or null.
            elems = F.variant_get(d, f"$.{n}", "array<variant>")
            arrays_ok = arrays_ok & F.coalesce(
                F.forall(elems, lambda e: e.isNull() | F.schema_of_variant(e).isin("STRING", "VOID")), F.lit(True)
            )
    key_value = F.try_variant_get(d, f"$.{key}", "string")
    reason = (
        F.when(d.isNull(), F.lit("malformed JSON"))
        .when(~F.schema_of_variant(d).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(F.size(bad_fields) > 0, F.concat(F.lit("wrong type: "), F.array_join(bad_fields, ",")))
        .when(~arrays_ok, F.lit("wrong type: array element is not a string"))
        .when(key_value.isNull() | (key_value == F.lit("")), F.lit(f"missing {key}"))
    )
    for n, t in fields:
        if isinstance(t, T.IntegerType):
            # A whole number that does not fit in 32 bits.
            reason = reason.when(
                kinds[n].isin(*_INTEGRAL) & F.try_variant_get(d, f"$.{n}", "int").isNull(), F.lit(f"{n} out of range")
            )
    typed = {n: F.try_variant_get(d, f"$.{n}", t.simpleString()) for n, t in fields}
    if extras_col is not None:
        extras = F.map_filter(F.from_json(F.col("line"), "map<string,string>"), lambda k, v: ~k.isin(*declared))
        typed[extras_col] = F.when(F.size(extras) > 0, extras)
    valid = F.col("_reason").isNull()
    return staged.withColumn("_reason", reason).select(
        "seq", F.when(~valid, F.col("line")).alias("line"), F.col("_reason").alias("reason"), *[F.when(valid, c).alias(n) for n, c in typed.items()]
    )


def split_checked(checked: DataFrame) -> Parsed:
    """Valid documents and quarantine of checked lines; store these first where both are needed, so that lines are parsed once."""
    rows = checked.filter(F.col("reason").isNull()).drop("line", "reason")
    return Parsed(rows, checked.filter(F.col("reason").isNotNull()).select("seq", "line", "reason"))


def check_business_lines(lines: DataFrame) -> DataFrame:
    """Business documents from JSON lines, checked against the declared business fields."""
    return check_json_documents(lines, schemas.BUSINESS_FIELDS, "business_id", "extras")


def parse_business_lines(lines: DataFrame) -> Parsed:
    """Valid business documents of JSON lines, and the quarantine."""
    return split_checked(check_business_lines(lines))


def line_counts(lines: DataFrame, parsed: Parsed) -> DataFrame:
    """Rows (outcome, n) for outcomes 'valid', 'skipped' (blank lines) and 'quarantined'."""
    skipped = lines.filter(F.col("line").isNull() | is_blank(F.col("line"))).agg(F.count(F.lit(1)).alias("n"))
    valid = parsed.rows.agg(F.count(F.lit(1)).alias("n"))
    bad = parsed.quarantine.agg(F.count(F.lit(1)).alias("n"))
    return (
        valid.select(F.lit("valid").alias("outcome"), "n")
        .unionByName(skipped.select(F.lit("skipped").alias("outcome"), "n"))
        .unionByName(bad.select(F.lit("quarantined").alias("outcome"), "n"))
    )
