"""Helpers over Spark's VARIANT type for schemaless JSON records.

Raw records are JSON text whose fields may be absent, null, text, numbers or objects. Parsing once
into a VARIANT keeps the JSON type of each field, which plain string extraction loses (``0`` and
``"0"`` look alike as text). "Truthy" follows the convention of the source systems: a field counts
only when it is present and not null, ``""``, ``0``, ``false``, ``{}`` or ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_MARK = "end of document"

# Texts up to this size always fit into a VARIANT.
PARSED_BYTES = 16_000_000

_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON gives NULL."""
    return F.try_parse_json(text)


def parse_strict(text: Column | str) -> Column:
    """Parse text that must hold exactly one JSON value (white space around it allowed), else NULL.

    ``try_parse_json`` stops after the first value and ignores what follows, so ``[1] [2]`` or
    ``{"a":1}]`` would pass. The text is therefore parsed as the first of two elements, the second a
    known mark: text that closes the array early, or holds a second value, displaces the mark. A value
    too large for a VARIANT is NULL too; :func:`array_elements` reads arrays of any size.
    """
    text = F.col(text) if isinstance(text, str) else text
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    two = F.size(F.try_variant_get(marked, "$", "array<variant>")) == 2
    whole = two & (F.try_variant_get(marked, "$[1]", "string") == END_MARK)
    return F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))


def array_elements(text: Column | str, parsed: Column | None = None) -> Column:
    """The elements of text that holds one JSON array, as VARIANTs, else NULL.

    Only an element has to fit into a VARIANT, not the whole text: a large text that fails as one value is
    read element by element, with the known mark as its last element. ``parsed`` is the text's
    :func:`parse_strict` value when it was already computed.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = parse_strict(text) if parsed is None else parsed
    inner = F.regexp_replace(F.rtrim(text, F.lit(" \t\n\r")), r"\]\z", f',"{END_MARK}"]')
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = F.from_json(inner, "array<variant>", strict)
    whole = F.try_variant_get(F.try_element_at(marked, F.lit(-1)), "$", "string") == END_MARK
    large = F.when(parsed.isNull() & (F.octet_length(text) > PARSED_BYTES) & whole, F.slice(marked, 1, F.size(marked) - 1))
    return F.coalesce(F.try_variant_get(parsed, "$", "array<variant>"), large)


def field(v: Column, name: str) -> Column:
    """The value of top-level key ``name`` as a VARIANT, or NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(x: Column) -> Column:
    """The JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID (null), ..."""
    return F.schema_of_variant(x)


def is_object(x: Column, k: Column | None = None) -> Column:
    k = kind(x) if k is None else k
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def is_string(x: Column, k: Column | None = None) -> Column:
    k = kind(x) if k is None else k
    return F.coalesce(k == "STRING", F.lit(False))


def is_number(x: Column, k: Column | None = None) -> Column:
    k = kind(x) if k is None else k
    return F.coalesce(k.rlike(_NUMERIC_KINDS), F.lit(False))


def as_text(x: Column) -> Column:
    """Text of a value: strings verbatim, numbers in decimal form, objects and arrays as JSON; null stays NULL."""
    return F.try_variant_get(x, "$", "string")


def as_double(x: Column) -> Column:
    return F.try_variant_get(x, "$", "double")


def truthy(x: Column, k: Column | None = None) -> Column:
    """True when the value is present and not null, empty text, zero, false, ``{}`` or ``[]``.

    ``k`` is the value's kind when it was already computed in an earlier projection.
    """
    k = kind(x) if k is None else k
    return F.coalesce(
        F.when(k.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "STRING", as_text(x) != "")
        .when(k.rlike(_NUMERIC_KINDS), as_double(x) != 0)
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .when(k.startswith("ARRAY"), F.size(F.try_variant_get(x, "$", "array<variant>")) > 0)
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def first_truthy(*values: Column | tuple[Column, Column]) -> Column:
    """The first truthy VARIANT among ``values`` (each a value or a ``(value, kind)`` pair), or NULL."""
    pairs = [v if isinstance(v, tuple) else (v, None) for v in values]
    return F.coalesce(*[F.when(truthy(v, k), v) for v, k in pairs])


def with_fields(df: DataFrame, v: Column, paths: dict[str, str]) -> DataFrame:
    """Add one VARIANT column per JSON path and, in a second projection, its kind as ``<name>_kind``.

    Computing values and kinds in their own projections lets later expressions refer to them by
    column instead of repeating the lookups, which keeps generated code small.
    """
    staged = df.withColumns({name: F.try_variant_get(v, path, "variant") for name, path in paths.items()})
    return staged.withColumns({f"{name}_kind": kind(F.col(name)) for name in paths})


def non_empty_text(x: Column) -> Column:
    """Text of the value when it is present, not null and not the empty string; else NULL."""
    t = as_text(x)
    return F.when(t != "", t)


def emit(df: DataFrame, row: Column) -> DataFrame:
    """Select the fields of the struct ``row`` as columns, through a one-element generator.

    Filters on the emitted columns then stay above the generator: Catalyst cannot push them down
    and re-evaluate the field lookups next to the raw record, so each record is parsed once.
    """
    return df.select(F.inline(F.array(row)))
