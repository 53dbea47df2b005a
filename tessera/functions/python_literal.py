"""Turn Python dict literals into JSON text, so that the rules for JSON records judge them too.

Some producers print a record as a Python dict instead of writing JSON. The text is cut into
tokens and each is rewritten; nothing is evaluated but the escapes within a string. Anything that is no
string, decimal number, ``True``, ``False``, ``None``, list or dict gives null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _translator():
    # Built in a function so that tasks receive it by value and need nothing of this package installed.
    import ast
    import json
    import re
    import warnings

    token = re.compile(r"""
        [ \t\r\n\f]+
      | (?P<string>[rRuU]?(?:'''(?:[^\\]|\\.)*?'''|\"""(?:[^\\]|\\.)*?\"""|'(?:[^'\\\r\n]|\\.)*'|"(?:[^"\\\r\n]|\\.)*"))
      | (?P<number>-?(?:[0-9][0-9_]*(?:\.[0-9_]*)?|\.[0-9][0-9_]*)(?:[eE][+-]?[0-9]+)?(?![\w.]))
      | (?P<name>(?:True|False|None)(?!\w))
      | (?P<mark>[\[\]{}:,])""", re.VERBOSE | re.DOTALL)
    json_number = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
    names = {"True": "true", "False": "false", "None": "null"}

    def rewritten(text: str) -> str | None:
        parts, kinds, at, strings = [], [], 0, []

        def close_string() -> None:
            if strings:  # neighbouring strings are one; surrogates in pairs are a character, others no text
                whole = "".join(strings).encode("utf-16", "surrogatepass").decode("utf-16")
                parts.append(json.dumps(whole))
                kinds.append("value")
                strings.clear()

        while at < len(text):
            found = token.match(text, at)
            if not found:
                return None
            at, kind, piece = found.end(), found.lastgroup, found.group()
            if kind == "string":
                with warnings.catch_warnings():
                    warnings.simplefilter("ignore")
                    strings.append(ast.literal_eval(piece))
            elif kind:
                close_string()
                if kind == "mark":
                    if piece in "]}" and kinds[-2:] == ["value", ","]:  # a comma may end a list or dict
                        parts.pop()
                    kind = "value" if piece in "]}" else piece
                elif kind == "name":
                    piece, kind = names[piece], "value"
                else:
                    # A number that JSON would spell otherwise goes as text, and so keeps its spelling.
                    piece, kind = piece if json_number.fullmatch(piece) else json.dumps(piece), "value"
                parts.append(piece)
                kinds.append(kind)
        close_string()
        return " ".join(parts) if parts and parts[0] == "{" else None

    def to_json(text: str) -> str | None:
        """The literal as JSON text with the same members, or None. Whether lists and dicts are
        well-formed is left to the JSON parser."""
        try:
            return rewritten(text)
        except (SyntaxError, ValueError):  # a broken escape
            return None

    return to_json


literal_to_json = _translator()


def json_of_literal(text: Column) -> Column:
    """The JSON text of a column of Python dict literals; null for other text."""
    build = _translator

    @F.arrow_udf("string")
    def translated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_json = build()
        for texts in batches:
            yield pa.array([None if value is None else to_json(value) for value in texts.to_pylist()], pa.string())

    return translated(text)
