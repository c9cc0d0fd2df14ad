"""Reading stored document text as JSON, entirely with Spark's built-in expressions.

A stored body is a *document* when it is exactly one strict JSON value: member
names quoted, no name repeated within any object at any depth, standard literals
only, and nothing but JSON white space around it. ``strict_json`` turns such a
body into a parsed ``VARIANT`` and every other body into null, so malformed text
never fails a job; all readers of the collection build on it and therefore agree.

Spark's ``try_parse_json`` already rejects repeated names, unquoted names, single
quotes, comments and truncated text, but it stops after the first value and
ignores whatever follows. To see trailing text, the body is parsed as the first
element of a two-element array whose second element is a 64-bit hash of the body
itself: the array only comes back as ``[value, hash]`` when the body held one value
and nothing else (a body would have to contain its own hash to pass otherwise).

The parsed document is kept in that checked ``[value, hash]`` form and members
are read from it in place (``$[0]['age']``), which avoids copying the value out
of the array for every row. ``parse_documents`` adds it to a DataFrame through a
one-row generator, so that later filters and projections read the parsed column
instead of having the parse copied into each of them by the optimizer.

Variant keeps the literal's kind: integer literals come back as ``BIGINT``, any
literal with a fraction as ``DECIMAL`` (``7.0`` included) and one with an exponent
as ``DOUBLE``. That distinction is what "an integer literal" means below.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

# JSON's four white-space characters: space, tab, line feed, carriage return.
_FIRST_CHAR = r"(?s)^[ \t\n\r]*(.)"

# Tokens of a body: whole string literals, or an unquoted member name with the
# character before it and the colon after it. Strings are matched first so that
# text inside them is never taken for a name; possessive quantifiers keep the
# regex engine from backtracking (and from deep recursion on long strings).
_STRING_OR_BARE_NAME = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{,][ \t\n\r]*+[^ \t\n\r"{}\[\],:]++[ \t\n\r]*+:'
# An unquoted member name must be an identifier: a letter, _ or $, then letters, digits, _ or $.
_IDENTIFIER_NAME = r"^[{,][ \t\n\r]*[\p{L}_$][\p{L}\p{N}_$]*[ \t\n\r]*:$"

# Relaxed reading accepts unquoted member names but no other extension of JSON.
RELAXED_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_path(name: str, prefix: str = "$") -> str | None:
    """A variant path to member ``name`` below ``prefix``, or None when no path can name it.

    Bracketed names are taken literally, quoted with ``'`` or ``"``; a name holding
    both quote characters has no path and is read through a map instead.
    """
    if "'" not in name:
        return f"{prefix}['{name}']"
    if '"' not in name:
        return f'{prefix}["{name}"]'
    return None


def variant_member(value: Column, name: str, prefix: str = "$", data_type: str = "variant") -> Column:
    """Member ``name`` of the object at ``prefix`` in ``value``, as ``data_type``; null when absent."""
    path = member_path(name, prefix)
    if path is not None:
        return F.try_variant_get(value, path, data_type)
    members = F.try_variant_get(value, prefix, "map<string,variant>")
    return F.try_variant_get(F.try_element_at(members, F.lit(name)), "$", data_type)


def strict_json(text: Column | str) -> Column:
    """The parsed document of a body that is exactly one strict JSON value; null for anything else.

    The result is the ``VARIANT`` array ``[value, hash]``; read it with the functions
    of this module, or get the value alone with ``document_value``.
    """
    text = _col(text)
    seal = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    # Bind the parse to a lambda variable so the check and the result share one parse.
    checked = F.transform(
        F.array(F.struct(wrapped.alias("w"), seal.alias("s"))),
        lambda x: F.when(F.try_variant_get(x["w"], "$[1]", "bigint") == x["s"], x["w"]),
    )
    return checked.getItem(0)


def document_value(doc: Column | str) -> Column:
    """The parsed JSON value of a document as a ``VARIANT`` of its own."""
    return F.try_variant_get(_col(doc), "$[0]", "variant")


def parse_documents(df: DataFrame, body: str = "body", name: str = "_doc") -> DataFrame:
    """Add the parsed document of ``body`` as column ``name``, computed once per row.

    The parse runs inside a one-row generator: filters on fields read from the
    document stay above it instead of being rewritten into repeated parses.
    """
    keep = [F.col(c) for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(strict_json(F.col(body)).alias(name)))))


def json_kind(text: Column | str, doc: Column | str) -> Column:
    """Kind of a parsed body: object, array, string, number, boolean or null; null when it did not parse.

    ``doc`` is ``strict_json(text)``. Once the body is known to be one JSON value, its
    first non-blank character tells the kind, which avoids walking the whole value.
    """
    first = F.regexp_extract(_col(text), _FIRST_CHAR, 1)
    return (
        F.when(_col(doc).isNull(), F.lit(None).cast("string"))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def is_object(text: Column | str, doc: Column | str) -> Column:
    """Whether the body parsed to a JSON object."""
    return _col(doc).isNotNull() & (F.regexp_extract(_col(text), _FIRST_CHAR, 1) == "{")


def member(doc: Column | str, name: str) -> Column:
    """The member named exactly ``name`` of an object, as ``VARIANT``; null when absent or not an object."""
    return variant_member(_col(doc), name, "$[0]")


def held_int(doc: Column | str, name: str = "age") -> Column:
    """The 32-bit integer a document holds in member ``name``, else null.

    The member must be an integer literal (no fraction, no exponent) between
    -2147483648 and 2147483647; strings such as ``"7"``, ``7.0``, ``7.5``, ``7e0``,
    larger numbers, lists, objects, booleans and JSON null all give null.
    """
    value = member(doc, name)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def text_member(doc: Column | str, name: str) -> Column:
    """Member ``name`` of a document when it is a JSON string, decoded; null otherwise."""
    value = member(doc, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def age_kind(text: Column | str, doc: Column | str, name: str = "age") -> Column:
    """How member ``name`` is written in a body.

    One of not_object, missing, null, string, boolean, array, object, integer,
    big_integer (an integer literal outside 32 bits) or fraction (any other number).
    Integer literals too large for 64 bits are stored as decimals; only those rare
    decimals are told apart from fractions by their raw text.
    """
    text = _col(text)
    value = member(doc, name)
    schema = F.schema_of_variant(value)
    raw_path = member_path(name)
    raw = F.get_json_object(text, raw_path) if raw_path else F.lit(None).cast("string")
    return (
        F.when(~is_object(text, doc), "not_object")
        .when(value.isNull(), "missing")
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "BIGINT", F.when(F.try_variant_get(value, "$", "int").isNotNull(), "integer").otherwise("big_integer"))
        .when(raw.rlike(r"^-?[0-9]+$"), "big_integer")
        .otherwise("fraction")
    )


def member_count(doc: Column | str) -> Column:
    """Number of top-level members of an object document; null for other values."""
    members = F.try_variant_get(_col(doc), "$[0]", "map<string,variant>")
    return F.when(members.isNotNull(), F.size(members)).cast("int")


def relaxed_object(text: Column | str, members: str) -> Column:
    """The named ``members`` (a schema such as ``"age: VARIANT"``) of a body whose member names may be unquoted.

    Null unless the body is one JSON object, with white space around it allowed.
    Unquoted names must be identifiers; when a name repeats, its last occurrence
    counts. As in ``strict_json``, a hash of the body placed after it detects
    trailing text. Spark's parser accepts some unquoted names that are not
    identifiers (``1a``, ``a-b``), so those are looked for in the text first.
    """
    text = _col(text)
    seal = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"d":'), text, F.lit(',"s":'), seal.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, f"d STRUCT<{members}>, s BIGINT", RELAXED_JSON_OPTIONS)
    # Further members after the body would pass as members of the wrapper, but not as elements of an array.
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")), "array<string>", RELAXED_JSON_OPTIONS)
    alone = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == seal.cast("string"))
    tokens = F.regexp_extract_all(text, F.lit(_STRING_OR_BARE_NAME), 0)
    bad_name = F.exists(tokens, lambda t: ~t.startswith('"') & ~t.rlike(_IDENTIFIER_NAME))
    return F.when((parsed.getField("s") == seal) & alone & ~bad_name, parsed.getField("d"))


def relaxed_user(text: Column | str) -> Column:
    """``STRUCT<name STRING, age INT>`` read from a body whose member names may be unquoted.

    ``name`` is kept only when it is a JSON string and ``age`` only when it is an
    integer literal within 32 bits. Anything else gives nulls; see ``relaxed_object``.
    """
    user = relaxed_object(text, "name: VARIANT, age: VARIANT")
    name, age = user.getField("name"), user.getField("age")
    return F.struct(
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("name"),
        F.when(F.schema_of_variant(age) == "BIGINT", F.try_variant_get(age, "$", "int")).alias("age"),
    )


def _int_of_digits(value: Column) -> Column:
    """A JSON string of ASCII digits with an optional minus, as a 32-bit integer."""
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def _int_of_number(value: Column) -> Column:
    """A JSON number that is exactly a 32-bit integer, however it is written (``7``, ``7.0``, ``7e0``).

    Numbers with an exponent or more than 38 digits are compared as 64-bit floats.
    """
    number = F.try_variant_get(value, "$", "double")
    # A 32-bit integer has at most ten digits between its zeros; more are a fraction that a double may round away.
    digits = F.regexp_replace(F.try_variant_get(value, "$", "string"), r"E.*|[-.]", "")
    exact = (number == F.floor(number)) & (F.length(F.regexp_replace(digits, r"^0+|0+$", "")) <= 10)
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number & exact & number.between(-(2**31), 2**31 - 1), number.cast("int"))


def recovered_user(text: Column | str) -> Column:
    """``STRUCT<name STRING, age INT>`` with every age that can be read without loss.

    The body is read as in ``relaxed_object``. Its age may be a number equal to a
    32-bit integer, a string of digits, or an object with ``$numberInt`` as its only
    member and such a string. ``name`` is kept when it is a JSON string.
    """
    user = relaxed_object(text, "name: VARIANT, age: VARIANT").alias("user")
    written = relaxed_object(text, "age: STRING").getField("age").alias("written")
    # Bound to a lambda variable, each reading is done once.
    return F.transform(F.array(F.struct(user, written)), _recovered).getItem(0)


def _recovered(read: Column) -> Column:
    name, age = read["user"]["name"], read["user"]["age"]
    # Read as a map, an object keeps repeated members in order.
    members = F.when(read["written"].startswith("{"), F.from_json(read["written"], "map<string,variant>", RELAXED_JSON_OPTIONS))
    only = F.forall(F.map_keys(members), lambda k: k == "$numberInt") & (F.size(members) > 0)
    extended = F.when(only, _int_of_digits(F.try_element_at(F.map_values(members), F.lit(-1))))
    is_text = F.coalesce(F.schema_of_variant(age) == "STRING", F.lit(False))
    return F.struct(
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("name"),
        F.when(is_text, _int_of_digits(age)).otherwise(F.coalesce(_int_of_number(age), extended)).alias("age"),
    )


def _text(value: str) -> str:
    """Text that Spark can hold: half a surrogate pair becomes a question mark."""
    return value.encode("utf-8", "replace").decode()


def json_leaves(text: str) -> list[tuple[str, str, str | None, float | None]]:
    """``(path, kind, text, number)`` of every leaf inside a strict JSON object; paths are JSON Pointers."""
    document = json.loads(text, parse_int=float, strict=False)
    leaves, open_values = [], [("", document)] if document else []
    while open_values:
        path, value = open_values.pop()
        if value and isinstance(value, dict):
            open_values += [(f"{path}/{_text(name).replace('~', '~0').replace('/', '~1')}", child) for name, child in value.items()]
        elif value and isinstance(value, list):
            open_values += [(f"{path}/{at}", child) for at, child in enumerate(value)]
        elif isinstance(value, str):
            leaves.append((path, "string", _text(value), None))
        elif isinstance(value, bool):
            leaves.append((path, "boolean", str(value).lower(), None))
        elif isinstance(value, float):
            leaves.append((path, "number", None, value))
        else:
            leaves.append((path, {dict: "object", list: "array"}.get(type(value), "null"), None, None))
    return leaves
