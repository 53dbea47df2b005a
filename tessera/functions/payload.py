"""Column expressions over pin payloads: decoding, field extraction and validation.

Every expression here is a built-in Spark expression, so it stays inside whole-stage
code generation. A payload is parsed once, strictly, into a VARIANT, which decides whether
it is one JSON object and gives each member's type and value. Only when a member is an object,
an array or a fractional number is the text parsed again, to give the member as written.
Payload text is never evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schema import INTEGER_FIELDS, PIN_FIELDS, TEXT_FIELDS

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(binary: Column) -> Column:
    """The bytes decoded as UTF-8, or null when they are not well-formed UTF-8.

    A leading byte-order mark stays as U+FEFF; nothing is trimmed or normalised.
    """
    return F.try_validate_utf8(binary.cast("string"))


def is_utf8(binary: Column) -> Column:
    """Whether the bytes are well-formed UTF-8 (null for a null value)."""
    return F.is_valid_utf8(binary.cast("string"))


def is_json_object(variant: Column) -> Column:
    """Whether a VARIANT holds a JSON object (false when it is null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def text_struct(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# A number of a JSON text, with what stands between it and the number before: strings are passed whole.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A minus zero that is a member's whole value.
_MINUS_ZERO = ":[ \t\r\n]*-0[ \t\r\n]*[,}]"
# A character outside the Basic Multilingual Plane as two escapes, another escape, or plain text.
_ESCAPES = r"(?s)\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\.|[^\\]+"


def _marked_numbers(text: Column) -> Column:
    """JSON text whose numbers stand as strings that begin with the text's own digest.

    Parsers respell numbers but leave strings as they are.
    """
    return F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.concat(F.lit('$1"'), F.md5(text), F.lit('$2"')))


def members_as_written(text: Column, names: Sequence[str]) -> Column:
    """The JSON texts of top-level members that are numbers, objects or arrays, as an array.

    White space outside strings is dropped, members keep their order, numbers their spelling, and
    characters stand for themselves. Use it only on text that is one JSON object.
    """
    def character(part: Column) -> Column:
        units = F.unhex(F.concat(F.substring(part, 3, 4), F.substring(part, 9, 4)))
        return F.when(F.length(part) == 12, F.when(part.startswith("\\u"), F.decode(units, "UTF-16BE"))).otherwise(part)

    def unescaped(value: Column) -> Column:
        parts = F.transform(F.regexp_extract_all(value, F.lit(_ESCAPES), F.lit(0)),
                            lambda part: F.coalesce(character(part), part))
        return F.when(value.contains("\\uD"), F.array_join(parts, "")).otherwise(value)

    def values(found: Column) -> Column:
        mark = F.concat(F.lit('"?'), F.md5(text), F.lit('([^"]*)"?'))
        return F.transform(F.transform(F.array(*[found.getField(n) for n in names]),
                                       lambda value: F.regexp_replace(value, mark, F.lit("$1"))), unescaped)

    # The parsed members are bound as the element of an array, so that they are parsed once.
    return F.transform(F.array(F.from_json(_marked_numbers(text), text_struct(names))), values)[0]


def member_names(text: Column) -> Column:
    """The distinct top-level member names in ascending order; null unless the text is one JSON object.

    Unlike :func:`parsed`, this takes objects that repeat a name.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    is_object = (F.get(whole, F.lit(1)) == F.md5(text)) & text.rlike(r"^[ \t\r\n]*[{]")
    return F.when(is_object, F.array_sort(F.array_distinct(F.json_object_keys(text))))


def _path(name: str) -> str:
    """The variant path of a top-level member; paths have no escapes, so the bracket
    quote is one the name does not contain."""
    if "'" not in name:
        return f"$['{name}']"
    if '"' not in name:
        return f'$["{name}"]'
    raise ValueError(f"a member name holding both quote characters cannot be read: {name!r}")


def _sql_path(name: str) -> str:
    """The variant path of a top-level member, as a SQL string literal."""
    return "'" + _path(name).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_INTEGRAL_SQL = ", ".join(f"'{t}'" for t in _INTEGRAL_TYPES)


def _kind_sql(m: str, t: str) -> str:
    """'missing', 'null', 'string', 'integer', 'number' or 'other' for one member."""
    return (f"CASE WHEN {m} IS NULL THEN 'missing' WHEN is_variant_null({m}) THEN 'null' "
            f"WHEN {t} = 'STRING' THEN 'string' WHEN {t} IN ({_INTEGRAL_SQL}) THEN 'integer' "
            f"WHEN {t} IN ('DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL') THEN 'number' ELSE 'other' END")


def _integer_sql(m: str, k: str) -> str:
    """A 64-bit integer from a JSON integer or from a string of ASCII digits."""
    text = f"try_variant_get({m}, '$', 'string')"
    return (f"CASE WHEN {k} = 'integer' THEN try_variant_get({m}, '$', 'bigint') "
            f"WHEN {k} = 'string' AND {text} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({text} AS BIGINT) END")


def _respelled_sql(text: str, m: str, k: str) -> str:
    """Whether a number's parsed value ``m`` may be written in another way: fractions and -0."""
    return (f"({k} = 'number' OR ({k} = 'integer' AND try_variant_get({m}, '$', 'bigint') = 0 "
            f"AND {text} RLIKE '{_MINUS_ZERO}'))")


def _text_sql(text: str, name: str, m: str, k: str) -> str:
    """A text field's value: a string as it is, a number as the text writes it, such as 1.50 or 1e3."""
    plain = f"try_variant_get({m}, '$', 'string')"
    # The digest that marks a number has 32 characters.
    raw = f"substr(get_json_object(_marked, {_sql_path(name)}), 33)"
    return f"CASE WHEN {_respelled_sql(text, m, k)} THEN coalesce({raw}, {plain}) ELSE {plain} END"


def judge_pins(df: DataFrame, text_col: str) -> DataFrame:
    """Judge each row's ``text_col`` as a pin record and add the verdict columns.

    Adds ``accepted`` (boolean), ``reason`` (null when accepted), ``reject_class``
    (``malformed``, ``missing``, ``null`` or ``type``), ``reject_field`` (the first failing
    field in declared order, null for malformed) and the eleven typed pin fields, which are
    null when the record is rejected.

    A record is accepted when the text is one JSON object holding all eleven fields, each
    valid. Text fields take a JSON string, or a number (kept as its text). ``index`` and
    ``downloaded`` take a JSON integer without fraction or exponent, or a string of ASCII
    digits with an optional leading minus, within 64-bit range. Other members are ignored.
    """
    base = [_q(c) for c in df.columns]
    idx = {n: i for i, n in enumerate(PIN_FIELDS)}
    # Stage 1: one strict parse per payload.
    staged = parsed(df, text_col)
    # Stage 2: each member once, as a VARIANT, and whether the payload is one object.
    staged = staged.selectExpr(
        *base, f"{_object_test(_q(text_col), '_v')} AS _obj",
        *[f"variant_get(_v, {_sql_path(n)}, 'variant') AS _m{idx[n]}" for n in PIN_FIELDS])
    # Stage 3: the type of each member, once.
    staged = staged.selectExpr(
        *base, "_obj", *[f"_m{i}" for i in range(len(PIN_FIELDS))],
        *[f"schema_of_variant(_m{i}) AS _s{i}" for i in range(len(PIN_FIELDS))])
    # Stage 4: kinds, the text fields' values and the integer fields' values. A text field
    # is valid only as a string or a number, whose text the VARIANT gives as written.
    staged = staged.selectExpr(
        *base, "_obj", *[f"_m{i}" for i in range(len(PIN_FIELDS))],
        *[f"{_kind_sql(f'_m{i}', f'_s{i}')} AS _k{i}" for i in range(len(PIN_FIELDS))])
    text = _q(text_col)
    respelled = " OR ".join(_respelled_sql(text, f"_m{idx[n]}", f"_k{idx[n]}") for n in TEXT_FIELDS)
    staged = staged.withColumn("_marked", F.when(F.expr(respelled), _marked_numbers(F.col(text))))
    staged = staged.selectExpr(
        *base, "_obj", *[f"_k{i}" for i in range(len(PIN_FIELDS))],
        *[f"{_text_sql(text, n, f'_m{idx[n]}', f'_k{idx[n]}')} AS _x{idx[n]}" for n in TEXT_FIELDS],
        *[f"{_integer_sql(f'_m{idx[n]}', f'_k{idx[n]}')} AS _i{idx[n]}" for n in INTEGER_FIELDS])
    # Stage 5: the first failing field, in declared order.
    checks = []
    for n in PIN_FIELDS:
        i = idx[n]
        ok = f"_i{i} IS NOT NULL" if n in INTEGER_FIELDS else f"_k{i} IN ('string', 'integer', 'number')"
        cls = f"CASE WHEN _k{i} IN ('missing', 'null') THEN _k{i} ELSE 'type' END"
        checks.append(f"CASE WHEN NOT ({ok}) THEN named_struct('c', {cls}, 'f', '{n}') END")
    bad = (f"CASE WHEN NOT _obj THEN named_struct('c', 'malformed', 'f', CAST(NULL AS STRING)) "
           f"ELSE coalesce({', '.join(checks)}) END AS _bad")
    staged = staged.selectExpr(*base, *[f"_x{idx[n]}" for n in TEXT_FIELDS],
                               *[f"_i{idx[n]}" for n in INTEGER_FIELDS], bad)
    typed = [f"CASE WHEN _bad IS NULL THEN {('_i' if n in INTEGER_FIELDS else '_x') + str(idx[n])} END AS {_q(n)}"
             for n in PIN_FIELDS]
    return fence(staged.selectExpr(
        *base,
        "_bad IS NULL AS accepted",
        "CASE WHEN _bad.c = 'malformed' THEN 'malformed: not one JSON object' "
        "WHEN _bad IS NOT NULL THEN concat(_bad.c, ': ', _bad.f) END AS reason",
        "_bad.c AS reject_class",
        "_bad.f AS reject_field",
        *typed,
    ))


def pin_texts(df: DataFrame, text_col: str, names: Sequence[str] = PIN_FIELDS) -> DataFrame:
    """Add the named members of ``text_col`` as text columns, null unless it is one object.

    Strings, integers and booleans come from the VARIANT; other members are read from the text as
    written, which costs a second parse of the rows that hold one.
    """
    base = [_q(c) for c in df.columns]
    text = _q(text_col)
    staged = parsed(df, text_col)
    staged = staged.selectExpr(
        *base, f"{_object_test(text, '_v')} AS _obj",
        *[f"variant_get(_v, {_sql_path(n)}, 'variant') AS _m{i}" for i, n in enumerate(names)])
    staged = staged.selectExpr(
        *base, "_obj", *[f"_m{i}" for i in range(len(names))],
        *[f"schema_of_variant(_m{i}) AS _s{i}" for i in range(len(names))])
    def written(i: int) -> Column:
        zero = (F.try_variant_get(F.col(f"_m{i}"), "$", "bigint") == 0) & F.col(text).rlike(_MINUS_ZERO)
        return F.col(f"_s{i}").rlike("^(OBJECT|ARRAY|DOUBLE|FLOAT|DECIMAL)") | (
            F.col(f"_s{i}").isin(*_INTEGRAL_TYPES) & zero)

    found = F.when(F.col("_obj") & reduce(or_, [F.coalesce(written(i), F.lit(False)) for i in range(len(names))]),
                   members_as_written(F.col(text), names))
    staged = staged.withColumn("_written", found)
    cols = []
    for i, n in enumerate(names):
        m = F.col(f"_m{i}")
        value = F.when(written(i), F.col("_written")[i]).otherwise(F.try_variant_get(m, "$", "string"))
        cols.append(F.when(F.col("_obj") & ~F.is_variant_null(m), value).alias(n))
    return fence(staged.select(*base, *cols))


def parsed(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_v``, the strictly parsed text, null unless the whole text is one JSON value.

    The parser stops after the first value, so the text is parsed as the first element of an
    array whose second is the text's own digest: anything after the value moves or breaks it.
    Of members that repeat a name the last counts, as in most JSON readers; Spark needs the session's
    ``spark.sql.variant.allowDuplicateKeys`` for that, which is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base, text = [_q(c) for c in df.columns], _q(text_col)
    staged = df.selectExpr(*base, f"""try_parse_json(concat('[', {text}, ',"', md5({text}), '"]')) AS _w""")
    return staged.selectExpr(*base, f"CASE WHEN try_variant_get(_w, '$[1]', 'string') = md5({text}) "
                                    "THEN variant_get(_w, '$[0]', 'variant') END AS _v")


def _object_test(text: str, variant: str) -> str:
    """SQL: whether ``text``, strictly parsed as ``variant``, is one JSON object.

    Strict JSON whose first character after white space is ``{`` is an object, so the test
    is an anchored look at one character rather than a walk over the parsed value.
    """
    return f"({variant} IS NOT NULL AND {text} RLIKE '^[ \\t\\r\\n]*[{{]')"


def fence(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, but computed once below any later filter.

    The optimizer pushes filters through projections by inlining their expressions, which
    would repeat a payload parse once per predicate. Passing the row through ``inline``
    makes the columns generator output, which filters cannot be pushed beneath.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(_q(c)) for c in df.columns]))))
