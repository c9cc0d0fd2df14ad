"""Match stages: filter rows or raw documents with ``$match`` conditions.

A stage list such as ``[{"$match": {"age": {"$gte": 5}}}]`` becomes one Column
predicate: conditions of a stage and the stages themselves combine with AND, a
field that is absent or null never matches, and an empty list matches all. The
supported comparison operators are ``$gt``, ``$gte``, ``$lt``, ``$lte`` and
``$eq`` with integer literals; any other stage or operator is an error.

Stored requests (``run_match_requests``) keep their stage lists as text in a
table. They are parsed and checked in Spark, and every document is evaluated
against every request of its collection in one distributed pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from recordflow.functions.documents import RELAXED_JSON_OPTIONS, held_int, parse_documents

# The comparison operators a $match condition may use.
MATCH_OPERATORS = ("$gt", "$gte", "$lt", "$lte", "$eq")


def _compare(value: Column, operator: str | Column, literal: Column | int) -> Column:
    literal = F.lit(literal) if isinstance(literal, int) else literal
    if isinstance(operator, str):
        return {
            "$gt": value > literal,
            "$gte": value >= literal,
            "$lt": value < literal,
            "$lte": value <= literal,
            "$eq": value == literal,
        }[operator]
    return (
        F.when(operator == "$gt", value > literal)
        .when(operator == "$gte", value >= literal)
        .when(operator == "$lt", value < literal)
        .when(operator == "$lte", value <= literal)
        .when(operator == "$eq", value == literal)
    )


def column_named(name: str) -> Column:
    """The column whose name is exactly ``name`` (dots and other characters taken literally)."""
    return F.col("`" + name.replace("`", "``") + "`")


def match_terms(stages: Sequence[Mapping]) -> list[tuple[str, str, int]]:
    """The comparisons of a list of ``$match`` stages as ``(field, operator, literal)``; all of them must hold.

    Raises ``ValueError`` for any other stage, operator or literal type.
    """
    terms = []
    for stage in stages:
        if not isinstance(stage, Mapping) or list(stage.keys()) != ["$match"]:
            raise ValueError(f"unsupported stage: {stage!r}; only $match is supported")
        conditions = stage["$match"]
        if not isinstance(conditions, Mapping):
            raise ValueError(f"$match needs an object of field conditions, got {conditions!r}")
        for name, operators in conditions.items():
            if not isinstance(operators, Mapping) or not operators:
                raise ValueError(f"condition on {name!r} needs one or more operators, got {operators!r}")
            for operator, literal in operators.items():
                if operator not in MATCH_OPERATORS:
                    raise ValueError(f"unsupported operator {operator!r}; supported: {', '.join(MATCH_OPERATORS)}")
                if isinstance(literal, bool) or not isinstance(literal, int):
                    raise ValueError(f"{operator} needs an integer literal, got {literal!r}")
                terms.append((name, operator, literal))
    return terms


def match_condition(stages: Sequence[Mapping], field: Callable[[str], Column] = column_named) -> Column:
    """One Column predicate for a list of ``$match`` stages (see ``match_terms``); ``field(name)`` reads a field.

    The predicate is meant for ``DataFrame.filter``: where a field is absent or null
    it evaluates to null, which a filter treats as no match.
    """
    # Plain comparisons suffice and stay pushable into Parquet scans.
    compared = [_compare(field(name), operator, literal) for name, operator, literal in match_terms(stages)]
    return reduce(Column.__and__, compared) if compared else F.lit(True)


def match_pipeline(df: DataFrame, stages: Sequence[Mapping], body: str | None = None, doc: str | None = None) -> DataFrame:
    """Keep the rows of ``df`` that match ``stages``.

    On typed rows, fields are columns and the predicate is pushed into the scan.
    With ``body`` set, rows are raw documents and each field is read per document as
    a 32-bit integer literal of a strict JSON object; anything else never matches.
    With ``doc`` set, the documents were already parsed into that column (see
    ``recordflow.functions.parse_documents``) and the column is kept.
    """
    if doc is not None:
        return df.filter(match_condition(stages, lambda name: held_int(doc, name)))
    if body is None:
        return df.filter(match_condition(stages))
    parsed = parse_documents(df, body, "_match_doc")
    return match_pipeline(parsed, stages, doc="_match_doc").drop("_match_doc")


# Variant types of integer literals: 64-bit ones, and longer ones without a fraction.
_INTEGER_LITERAL = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"


def parse_match_requests(requests: DataFrame, pipeline: str = "pipeline") -> DataFrame:
    """Check each stored request's stage list and flatten its conditions.

    Adds ``valid`` and ``conditions ARRAY<STRUCT<field, op, lit BIGINT>>``. The text may
    use unquoted member names and surrounding white space; anything that is not an
    array of ``$match`` stages with supported operators and integer literals (no
    fraction) is invalid, including truncated text and trailing characters.
    """
    text = F.col(pipeline)
    seal = F.xxhash64(text)
    # A hash of the text placed after it is the second of two elements only if nothing follows the list.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")), "array<variant>", RELAXED_JSON_OPTIONS)
    sealed = (F.size(parsed) == 2) & (F.try_variant_get(F.get(parsed, F.lit(1)), "$", "bigint") == seal)
    stage_type = "array<map<string,map<string,map<string,variant>>>>"
    stages = F.when(sealed, F.try_variant_get(F.get(parsed, F.lit(0)), "$", stage_type))

    def operators_ok(ops: Column) -> Column:
        return (
            ops.isNotNull()
            & (F.size(ops) > 0)
            & F.forall(F.map_keys(ops), lambda k: k.isin(*MATCH_OPERATORS))
            & F.forall(F.map_values(ops), lambda v: F.schema_of_variant(v).rlike(_INTEGER_LITERAL))
        )

    def literal(value: Column) -> Column:
        # Integers beyond 64 bits compare with 32-bit fields as the nearest 64-bit one does.
        wide = F.try_variant_get(value, "$", "decimal(38,0)")
        return F.greatest(F.least(wide, F.lit(2**63 - 1)), F.lit(-(2**63))).cast("bigint")

    def stage_ok(stage: Column) -> Column:
        conditions = stage.getItem("$match")
        return (
            stage.isNotNull()
            & (F.size(stage) == 1)
            & conditions.isNotNull()
            & F.forall(F.map_values(conditions), operators_ok)
        )

    valid = stages.isNotNull() & F.coalesce(F.forall(stages, stage_ok), F.lit(False))
    conditions = F.flatten(
        F.flatten(
            F.transform(
                stages,
                lambda stage: F.transform(
                    F.map_entries(stage.getItem("$match")),
                    lambda fe: F.transform(
                        F.map_entries(fe["value"]),
                        lambda oe: F.struct(
                            fe["key"].alias("field"),
                            oe["key"].alias("op"),
                            literal(oe["value"]).alias("lit"),
                        ),
                    ),
                ),
            )
        )
    )
    return requests.withColumn("valid", valid).withColumn("conditions", F.when(valid, conditions))


def integer_members(doc: Column | str) -> Column:
    """``MAP<STRING, INT>`` of a parsed document's top-level members that hold 32-bit integer literals."""
    members = F.try_variant_get(F.col(doc) if isinstance(doc, str) else doc, "$[0]", "map<string,variant>")
    ints = F.map_filter(members, lambda _k, v: F.schema_of_variant(v) == "BIGINT")
    return F.map_filter(F.transform_values(ints, lambda _k, v: F.try_variant_get(v, "$", "int")), lambda _k, v: v.isNotNull())


def run_match_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Count, for every stored request, the documents of its collection that match it.

    ``requests`` has ``request_id``, ``coll`` (null for every collection) and
    ``pipeline``; ``documents`` has ``coll`` and ``body``. Returns ``request_id``,
    ``status`` (``ok`` or ``invalid``) and ``n_matched`` (null when invalid).

    Documents are first reduced to ``(coll, integer members, count)`` with map-side
    partial aggregation, so repeated shapes (and a very hot document) collapse before
    anything is joined, and requests with equal conditions are evaluated once. Each
    shape meets the conditions of its collection and those for every collection
    through an equi-join on the scope, which Spark broadcasts or splits by the
    measured sizes. The matching counts are summed per set of conditions.
    """
    checked = parse_match_requests(requests).select("request_id", "coll", "valid", F.to_json("conditions").alias("_key"), "conditions")
    asked = checked.where("valid").select(F.col("coll").alias("scope"), "_key", "conditions").dropDuplicates(["scope", "_key"])
    parsed = parse_documents(documents.select("coll", "body"), "body", "_doc")
    members = F.array_sort(F.map_entries(F.coalesce(integer_members("_doc"), F.create_map().cast("map<string,int>"))))
    shapes = parsed.groupBy("coll", members.alias("members")).agg(F.count(F.lit(1)).alias("cnt"))
    scoped = shapes.select(F.explode(F.array_distinct(F.array(F.col("coll"), F.lit(None)))).alias("scope"), F.map_from_entries("members").alias("fields"), "cnt")
    matched = F.coalesce(
        F.forall("conditions", lambda c: _compare(F.try_element_at("fields", c["field"]), c["op"], c["lit"])),
        F.lit(False),
    )
    pairs = scoped.join(asked, scoped["scope"].eqNullSafe(asked["scope"])).where(matched)
    counts = pairs.groupBy(asked["scope"], "_key").agg(F.sum("cnt").alias("n_matched")).withColumnRenamed("_key", "_asked")
    found = checked.join(counts, checked["coll"].eqNullSafe(counts["scope"]) & (checked["_key"] == counts["_asked"]), "left")
    return found.select(
        "request_id",
        F.when(F.col("valid"), "ok").otherwise("invalid").alias("status"),
        F.when(F.col("valid"), F.coalesce(F.col("n_matched"), F.lit(0))).cast("bigint").alias("n_matched"),
    )
