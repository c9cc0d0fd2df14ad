"""Brute-force Python readings of stored document text, used to check the Spark jobs.

These follow the documented rules directly with Python's ``json`` module: one
strict JSON value, quoted names, no name repeated in any object, no NaN or
Infinity, nothing but white space around it.
"""

from __future__ import annotations

import json
import re

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class _Repeated(ValueError):
    pass


def _no_repeats(pairs):
    names = [name for name, _ in pairs]
    if len(names) != len(set(names)):
        raise _Repeated("repeated member name")
    return dict(pairs)


def _reject_constant(text):
    raise ValueError(f"not JSON: {text}")


_MISSING = object()


def strict(text):
    """``(True, value)`` when ``text`` is one strict JSON value, else ``(False, None)``."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def is_int_literal(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def held_age(text, name="age"):
    ok, value = strict(text)
    if not ok or not isinstance(value, dict):
        return None
    age = value.get(name, _MISSING)
    if is_int_literal(age) and INT_MIN <= age <= INT_MAX:
        return age
    return None


def text_name(text, name="name"):
    ok, value = strict(text)
    if not ok or not isinstance(value, dict):
        return None
    member = value.get(name)
    return member if isinstance(member, str) else None


def kind(text):
    ok, value = strict(text)
    if not ok:
        return None
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def age_kind(text, name="age"):
    ok, value = strict(text)
    if not ok or not isinstance(value, dict):
        return "not_object"
    if name not in value:
        return "missing"
    age = value[name]
    if age is None:
        return "null"
    if isinstance(age, str):
        return "string"
    if isinstance(age, bool):
        return "boolean"
    if isinstance(age, list):
        return "array"
    if isinstance(age, dict):
        return "object"
    if is_int_literal(age):
        return "integer" if INT_MIN <= age <= INT_MAX else "big_integer"
    return "fraction"


MATCH_OPERATORS = {
    "$gt": lambda a, b: a > b,
    "$gte": lambda a, b: a >= b,
    "$lt": lambda a, b: a < b,
    "$lte": lambda a, b: a <= b,
    "$eq": lambda a, b: a == b,
}


def relaxed(text):
    """Read text whose member names may be unquoted identifiers (for texts without such patterns in strings)."""
    if text is None:
        return False, None
    quoted = re.sub(r'([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)\s*:', r'\1"\2":', text)
    return strict(quoted)


def match_conditions(text):
    """The ``(field, op, literal)`` conditions of a stored stage list, or None when it is invalid."""
    ok, value = relaxed(text.strip() if text is not None else None)
    if not ok or not isinstance(value, list):
        return None
    conditions = []
    for stage in value:
        if not isinstance(stage, dict) or list(stage) != ["$match"] or not isinstance(stage["$match"], dict):
            return None
        for field, ops in stage["$match"].items():
            if not isinstance(ops, dict) or not ops:
                return None
            for op, literal in ops.items():
                if op not in MATCH_OPERATORS or not is_int_literal(literal):
                    return None
                conditions.append((field, op, literal))
    return conditions


def count_matches(conditions, bodies):
    """How many bodies satisfy every condition, each field read as a held 32-bit integer."""
    return sum(
        all((v := held_age(body, f)) is not None and MATCH_OPERATORS[op](v, lit) for f, op, lit in conditions)
        for body in bodies
    )


def quote_names(text: str) -> str:
    """Quote unquoted member names (identifiers followed by a colon) outside strings."""
    out = []
    i, n = 0, len(text)
    in_string = False
    while i < n:
        c = text[i]
        if in_string:
            out.append(c)
            if c == "\\" and i + 1 < n:
                out.append(text[i + 1])
                i += 2
                continue
            in_string = c != '"'
            i += 1
            continue
        if c == '"':
            in_string = True
            out.append(c)
            i += 1
            continue
        if c.isalpha() or c in "_$":
            j = i
            while j < n and (text[j].isalnum() or text[j] in "_$"):
                j += 1
            k = j
            while k < n and text[k] in " \t\n\r":
                k += 1
            word = text[i:j]
            out.append(f'"{word}"' if k < n and text[k] == ":" else word)
            i = j
            continue
        out.append(c)
        i += 1
    return "".join(out)


def relaxed_user(text):
    """``(name, age)`` of a body read as one object whose member names may be unquoted; last repeat wins."""
    if text is None:
        return None, None
    try:
        value = json.loads(quote_names(text), parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(value, dict):
        return None, None
    name = value.get("name")
    age = value.get("age", _MISSING)
    return (
        name if isinstance(name, str) else None,
        age if is_int_literal(age) and INT_MIN <= age <= INT_MAX else None,
    )
