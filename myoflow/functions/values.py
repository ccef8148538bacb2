"""Coercion of loosely typed JSON values (Spark VARIANT) to numbers and text.

Uploads carry numbers, numeric text, booleans, null and junk under the same
key. A value is first probed once into four plain columns (its type name,
and its text, double and boolean readings); the coercions below are then
cheap expressions over those columns, which keeps generated code small.
A value *parses* as a number if it is a finite JSON number, a boolean, or
text holding exactly one decimal number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One decimal number with optional sign, point, exponent and surrounding white space.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@dataclass(frozen=True)
class JsonValue:
    """The probed readings of one VARIANT value."""
    kind: Column     # BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (JSON null),
                     # OBJECT<...>, ARRAY<...>; null when the key is absent
    text: Column     # the value read as text
    number: Column   # the value read as a double
    flag: Column     # the value read as a boolean
    raw: Column      # the value itself


def probe(df: DataFrame, name: str, v: Column) -> tuple[DataFrame, JsonValue]:
    """Add the probe columns of ``v`` to ``df`` under the prefix ``name``."""
    cols = {f"{name}__v": v}
    out = df.withColumns(cols)
    raw = F.col(f"{name}__v")
    kind = F.schema_of_variant(raw)
    # Text is never read as a number or boolean: a failed cast is slow.
    out = out.withColumns({
        f"{name}__kind": kind,
        f"{name}__text": F.try_variant_get(raw, "$", "string"),
        f"{name}__num": F.when(kind != "STRING", F.try_variant_get(raw, "$", "double")),
        f"{name}__flag": F.when(kind != "STRING", F.try_variant_get(raw, "$", "boolean")),
    })
    return out, JsonValue(F.col(f"{name}__kind"), F.col(f"{name}__text"), F.col(f"{name}__num"),
                          F.col(f"{name}__flag"), raw)


def inline(v: Column) -> JsonValue:
    """Probe expressions of ``v`` without adding columns (for lambdas)."""
    return JsonValue(F.schema_of_variant(v), F.try_variant_get(v, "$", "string"),
                     F.try_variant_get(v, "$", "double"), F.try_variant_get(v, "$", "boolean"), v)


def is_numeric(kind: Column) -> Column:
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def _is_integral(kind: Column) -> Column:
    # JSON integers parse as BIGINT, or as DECIMAL(p,0) beyond 18 digits; a
    # number written with a point and zero fraction ('7.0') is DECIMAL(p,0), p <= 18.
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def json_number(value: Column, path: str = "$") -> Column:
    """The number at ``path`` of a VARIANT: a finite double, or null when what is
    there does not parse. Its text is read first; most keys are absent, and
    text that is no number is never cast. A number comes from its text, as
    converting inside a VARIANT is slow; only booleans are read from there."""
    text, flag = (F.try_variant_get(value, path, t) for t in ("string", "double"))
    return F.when(text.rlike(NUMBER_TEXT), _finite(text.try_cast("double"))).when(text.isin("true", "false"), flag)


def json_given(jv: JsonValue) -> Column:
    """True unless the value is absent, null, false, a numeric zero or empty text."""
    missing = (jv.kind.isNull() | (jv.kind == "VOID")
               | ((jv.kind == "BOOLEAN") & ~jv.flag)
               | (is_numeric(jv.kind) & (jv.number == 0))
               | ((jv.kind == "STRING") & (jv.text == "")))
    return ~missing


def json_truthy(jv: JsonValue) -> Column:
    """As :func:`json_given`, but empty arrays and objects are false too."""
    container = jv.kind.startswith("ARRAY") | jv.kind.startswith("OBJECT")
    return json_given(jv) & ~(container & F.to_json(jv.raw).isin("[]", "{}"))


def _plain_decimal(number: Column) -> Column:
    """The shortest round-trip decimal without an exponent, with one fractional
    digit at least. Numbers beyond 28 digits keep their exponent."""
    text = number.cast("string")
    plain = (F.when(F.abs(number) < 1, text.try_cast("decimal(38,37)").cast("string"))
             .otherwise(text.try_cast("decimal(38,10)").cast("string")))
    return F.when(text.contains("E"), F.coalesce(F.regexp_replace(plain, r"(\.\d+?)0+$", "$1"), text)).otherwise(text)


def json_text(jv: JsonValue) -> Column:
    """Text: strings as is, integers as digits, other numbers as the shortest
    round-trip decimal ('7.0', '7.5'), booleans 'True'/'False', objects and
    arrays as JSON; null for an absent key or JSON null."""
    return (F.when(jv.kind == "STRING", jv.text)
            .when(_is_integral(jv.kind), F.try_variant_get(jv.raw, "$", "decimal(38,0)").cast("string"))
            .when(is_numeric(jv.kind), _plain_decimal(jv.number))
            .when(jv.kind == "BOOLEAN", F.when(jv.flag, "True").otherwise("False"))
            .when(jv.kind.startswith("ARRAY") | jv.kind.startswith("OBJECT"), F.to_json(jv.raw)))


def strip_whitespace(text: Column) -> Column:
    """Remove white space (Unicode-aware, tabs and newlines too) from both ends."""
    # Most text is plain and has none, which is quick to tell.
    return F.when(text.rlike(r"\A[!-~]([ -~]*[!-~])?\z"), text).otherwise(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
