"""Column functions: reading stored document text and the integer operators of record filters."""

from recordflow.functions.documents import (
    age_kind,
    document_value,
    held_int,
    is_object,
    json_kind,
    member_count,
    member_path,
    parse_documents,
    relaxed_user,
    strict_json,
    text_member,
    variant_member,
)
from recordflow.functions.integers import is_odd, plus_one, remainder_of_two, render_decimal

__all__ = [
    "age_kind",
    "document_value",
    "held_int",
    "is_object",
    "is_odd",
    "json_kind",
    "member_count",
    "member_path",
    "parse_documents",
    "plus_one",
    "relaxed_user",
    "remainder_of_two",
    "render_decimal",
    "strict_json",
    "text_member",
    "variant_member",
]
