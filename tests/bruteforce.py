"""Plain-Python statements of the parsing rules, used as brute-force checks of the Spark jobs.

They run row by row on small tables only; the jobs themselves never call them.
"""

from __future__ import annotations

import json
import re

INT32 = (-(2 ** 31), 2 ** 31 - 1)
LINE_BREAK = re.compile(r"\r\n|\r|\n")


class Sent(float):
    """A number with a fraction or exponent, which remembers its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_constant(name):
    raise ValueError(name)


def json_object(text: str | None):
    """The parsed object, or None when the text is not exactly one JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_float=Sent)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def json_text(value):
    """A JSON value as a text field reads it: strings as they are, other values as JSON text."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, Sent):
        return value.text
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def strict_int(value):
    """A JSON integer within 32 bits; False when present but unusable; None when absent."""
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, int) or not INT32[0] <= value <= INT32[1]:
        return False
    return value


def parse_record(text: str | None, text_fields: list[str], int_fields: list[str]):
    """(fields, corrupt) of one JSON record under a fixed schema."""
    obj = json_object(text)
    if obj is None:
        return None, True
    out = {}
    for f in int_fields:
        v = strict_int(obj.get(f))
        if v is False:
            return None, True
        out[f] = v
    for f in text_fields:
        out[f] = json_text(obj.get(f))
    return out, False


def lake_lines(body: str):
    return [line for line in LINE_BREAK.split(body) if line.strip(" \t\n\r\x0b\x0c") != "" and not line.isspace()]


def contract_text(value):
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return value
    return None


def contract_int(value):
    if isinstance(value, bool):
        out = int(value)
    elif isinstance(value, int):
        out = value
    elif isinstance(value, float):
        out = int(value)
    elif isinstance(value, str) and re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", value):
        out = int(value)
    else:
        return None
    return out if INT32[0] <= out <= INT32[1] else None


def check_contract(text: str | None, text_fields, int_fields, order):
    """(record, errors): the coerced record when accepted, else the sorted field names or ['body']."""
    obj = json_object(text)
    if obj is None:
        return None, ["body"]
    record, errors = {}, []
    for f in order:
        v = obj.get(f)
        coerced = contract_int(v) if f in int_fields else contract_text(v)
        if v is None or coerced is None:
            errors.append(f)
        record[f] = coerced
    return (None, sorted(errors)) if errors else (record, [])
