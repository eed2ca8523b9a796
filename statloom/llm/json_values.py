"""JSON parsing and JSON Schema validation using built-in Spark functions. Values and schemas are both columns.

Spark expressions cannot recurse, so a value and its schema are traversed breadth-first. Each node pairs a part of
the value with a subschema that applies to it. A violation within a branch of ``anyOf``, ``oneOf`` or ``not``
fails only that branch. These combinators are resolved after the traversal, innermost first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.frames import let, alias_columns

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# ``option`` is the node id of the nearest combinator branch; ``refs`` lists the references followed for this value.
_NODE_TYPE = f"struct<id: bigint, option: bigint, path: string, value: variant, schema: {_OBJECT}, refs: array<string>>"
# A finding with non-null ``options`` is an unresolved combinator.
_FINDING_TYPE = (
    "struct<option: bigint, fault: string, keyword: string, options: array<bigint>>"
)
_ROOT_ID = 0
_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
# JSON Schema keywords that constrain a value but are not implemented.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef additionalItems contains dependencies dependentRequired dependentSchemas if patternProperties "
    "propertyNames unevaluatedItems unevaluatedProperties"
).split()

# Maximum decimal precision of a variant. Only numbers with an exponent or a long run of digits can exceed it.
_MAX_DECIMAL_DIGITS = 38
_LONG_OR_EXPONENT_PATTERN = r"\d[eE][+-]?\d|\d{20}"
_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?\z"
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\w]++|[^-+.\w"]++'


def parse_json_strict(text: Column) -> Column:
    """Parse JSON into a variant, returning null for malformed input, duplicate keys or trailing content.

    ``to_json`` serializes a variant canonically: sorted keys, no whitespace, and normalized escapes and numbers.
    Input flagged by ``has_oversized_number`` also returns null, since parsing it would lose precision.
    """
    # Spark's parser stops after the first value, so wrap the text in an array with a sentinel to catch trailing content.
    sentinel = F.xxhash64(text).cast("string")
    items = F.try_parse_json(
        F.concat(
            F.lit("["), _normalize_numbers(text), F.lit(',"'), sentinel, F.lit('"]')
        )
    )
    return F.when(
        F.try_variant_get(items, "$[1]", "string") == sentinel,
        F.try_variant_get(items, "$[0]", "variant"),
    )


def has_oversized_number(text: Column) -> Column:
    """Check whether any number in the JSON text needs more than 38 digits in plain decimal notation."""
    return text.isNotNull() & _normalize_numbers(text).isNull()


def _normalize_numbers(text: Column) -> Column:
    """Rewrite all numbers as plain decimals, which Spark parses exactly. Return null if any would be too long."""

    def join_tokens(tokens: Column) -> Column:
        return F.when(
            F.forall(tokens, lambda token: token.isNotNull()), F.array_join(tokens, "")
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    normalized = F.transform(
        tokens,
        lambda token: F.when(token.rlike(_NUMBER_PATTERN), _plain(token)).otherwise(
            token
        ),
    )
    return F.when(
        text.rlike(_LONG_OR_EXPONENT_PATTERN), let(normalized, join_tokens)
    ).otherwise(text)


def _plain(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    significand = F.regexp_replace(F.concat(integer, fraction), r"\A0+", "")
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    # Represent the number as 0.<digits> * 10 ** point.
    parts = {
        "digits": F.rtrim(significand, F.lit("0")),
        "point": F.length(significand) - F.length(fraction) + shift,
    }

    def format_decimal(parsed: Column) -> Column:
        digits, point = parsed["digits"], parsed["point"]
        int_part = F.when(point > 0, F.rpad(digits, point, "0")).otherwise("0")
        frac_part = F.concat(
            F.repeat(F.lit("0"), -point),
            F.substr(digits, F.greatest(point, F.lit(0)) + 1),
        )
        fits = point.isNotNull() & (
            F.greatest(point, F.length(digits), F.length(digits) - point)
            <= _MAX_DECIMAL_DIGITS
        )
        return F.when(digits == "", "0").when(
            fits,
            F.concat(
                sign, F.concat_ws(".", int_part, F.when(frac_part != "", frac_part))
            ),
        )

    return let(F.struct(*alias_columns(parts)), format_decimal)


def parse_schema(text: Column) -> Column:
    """Parse a schema for ``find_schema_violations``; null for invalid JSON. Parse once per schema, not per value."""
    root = parse_json_strict(text)
    n_objects = F.regexp_count(text, F.lit(r"\{"))
    has_refs = F.to_json(root).contains('"$ref"')
    return F.when(
        root.isNotNull(),
        F.struct(
            *alias_columns({"root": root, "objects": n_objects, "refers": has_refs})
        ),
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a parsed JSON Schema (2020-12); return sorted messages like ``$.items[2].id: type``.

    Supported at any depth: ``type``, ``enum``, ``const``, numeric and size bounds, ``multipleOf``,
    ``pattern``, ``uniqueItems``, ``required``, ``properties``, ``additionalProperties``, ``prefixItems``, ``items``,
    ``allOf``, ``anyOf``, ``oneOf``, ``not``, and local ``$ref``, which may be recursive.

    Constraints that cannot be validated are also reported, e.g. ``$.id: unchecked pattern``: unsupported keywords,
    invalid Java regexes, and any unresolvable or circular ``$ref``. Annotations like ``format`` are ignored.
    """

    def visit_level(state: Column, _: Column) -> Column:
        findings = F.flatten(
            F.transform(
                state["nodes"], lambda node: _validate_node(node, schema["root"])
            )
        )
        children = F.flatten(
            F.transform(
                state["nodes"], lambda node: _get_child_nodes(node, schema["root"])
            )
        )
        return F.when(
            F.size(state["nodes"]) > 0,
            _make_state(children, F.concat(state["found"], findings)),
        ).otherwise(state)

    # The number of schema objects bounds the traversal depth, unless a ``$ref`` lets nested values reuse them.
    max_depth = F.when(
        schema["refers"], F.regexp_count(F.to_json(value), F.lit(r"[\[{]"))
    )
    max_levels = (schema["objects"] + 1) * (F.coalesce(max_depth, F.lit(0)) + 1)
    root = _make_node(
        F.lit(_ROOT_ID), F.lit(_ROOT_ID), F.lit("$"), value, schema["root"], F.array()
    )
    initial = _make_state(F.array(root), F.array())
    return F.aggregate(
        F.sequence(F.lit(1), max_levels),
        initial,
        visit_level,
        lambda state: _resolve_combinators(state["found"]),
    )


def _make_state(nodes: Column, findings: Column) -> Column:
    nodes = F.filter(nodes, lambda node: node["schema"].isNotNull())
    return F.struct(nodes, findings).cast(
        f"struct<nodes: array<{_NODE_TYPE}>, found: array<{_FINDING_TYPE}>>"
    )


def _make_node(
    node_id: Column,
    branch_id: Column,
    path: Column,
    value: Column,
    schema: Column,
    refs: Column,
) -> Column:
    """Build a ``_NODE_TYPE`` struct. A ``false`` schema becomes a keyword that always fails; ``true`` becomes null."""
    reject_all = F.when(
        ~schema.try_cast("boolean"), F.create_map(F.lit("not allowed"), schema)
    )
    keywords = F.coalesce(schema.try_cast(_OBJECT), reject_all)
    fields = {
        "id": node_id,
        "option": branch_id,
        "path": path,
        "value": value,
        "schema": keywords,
        "refs": refs,
    }
    return F.struct(*alias_columns(fields))


def _child_id(node: Column, keyword: Column, child_key: Column) -> Column:
    return F.xxhash64(node["id"], keyword, child_key)


def _get_keyword(node: Column, name: str) -> Column:
    return F.try_element_at(node["schema"], F.lit(name))


def _pick(name: Column, cases: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN that returns the case matching ``name``, or null. Other cases are not evaluated."""
    (first_name, first_result), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(name == case[0], case[1]),
        rest,
        F.when(name == first_name, first_result),
    )


def _get_child_nodes(node: Column, root_schema: Column) -> Column:
    """Return a node for each property or array item, and for each subschema that applies to the value itself."""

    def make_child(
        child_key: Column, path_suffix: Column, value: Column, schema: Column
    ) -> Column:
        child_id = _child_id(node, F.lit("part"), child_key)
        path = F.concat(node["path"], path_suffix)
        return F.when(
            value.isNotNull(),
            _make_node(child_id, node["option"], path, value, schema, F.array()),
        )

    def make_property_node(
        name: Column, value: Column, property_schema: Column
    ) -> Column:
        fallback = F.when(
            _get_keyword(node, "patternProperties").isNull(),
            _get_keyword(node, "additionalProperties"),
        )
        return make_child(
            name,
            F.concat(F.lit("."), name),
            value,
            F.coalesce(property_schema, fallback),
        )

    def make_item_node(value: Column, index: Column) -> Column:
        schema = F.coalesce(
            F.get(_get_keyword(node, "prefixItems").try_cast(_ARRAY), index),
            _get_keyword(node, "items"),
        )
        return make_child(
            index, F.concat(F.lit("["), index.cast("string"), F.lit("]")), value, schema
        )

    def expand_subschemas(entry: Column) -> Column:
        keyword, rule = entry["key"], entry["value"]

        def make_subschema_node(schema: Column, index: Column) -> Column:
            child_id = _child_id(node, keyword, index)
            branch_id = F.when(keyword.isin(*_COMBINATOR_KEYWORDS), child_id).otherwise(
                node["option"]
            )
            refs = F.when(
                keyword == "$ref", F.array_append(node["refs"], _string_or_null(rule))
            ).otherwise(node["refs"])
            return _make_node(
                child_id, branch_id, node["path"], node["value"], schema, refs
            )

        schemas = F.when(
            keyword == "$ref", F.array(_resolve_ref(node, rule, root_schema))
        )
        return F.transform(
            schemas.when(
                keyword.isin("allOf", *_COMBINATOR_KEYWORDS), _listed(rule)
            ).otherwise(F.array()),
            make_subschema_node,
        )

    property_schemas = F.coalesce(
        _get_keyword(node, "properties").try_cast(_OBJECT), F.create_map().cast(_OBJECT)
    )
    property_nodes = F.map_values(
        F.map_zip_with(
            node["value"].try_cast(_OBJECT), property_schemas, make_property_node
        )
    )
    children = F.coalesce(
        property_nodes,
        F.transform(node["value"].try_cast(_ARRAY), make_item_node),
        F.array(),
    )
    return F.concat(
        children,
        F.flatten(F.transform(F.map_entries(node["schema"]), expand_subschemas)),
    )


def _resolve_ref(node: Column, ref: Column, root_schema: Column) -> Column:
    """Resolve a JSON Pointer like ``#/$defs/point``; null if unresolvable or already followed for this value."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        element = F.get(schema.try_cast(_ARRAY), segment.try_cast("int"))
        return F.coalesce(F.try_element_at(schema.try_cast(_OBJECT), name), element)

    segments = F.split(_string_or_null(ref), "/")
    can_follow = (F.get(segments, 0) == "#") & ~F.array_contains(
        node["refs"], _string_or_null(ref)
    )
    return F.when(
        can_follow,
        F.aggregate(
            F.slice(segments, 2, F.size(segments)), root_schema, resolve_segment
        ),
    )


def _validate_node(node: Column, root_schema: Column) -> Column:
    """Return findings for the node's own violations, unchecked keywords and unresolved combinators."""

    def validate_keyword(entry: Column) -> Column:
        keyword, rule = entry["key"], entry["value"]

        def make_finding(
            template: str,
            name: Column,
            branch_id: Column = node["option"],
            branch_ids: Column = F.lit(None),
        ) -> Column:
            message = F.concat(node["path"], F.format_string(template, name))
            return F.struct(branch_id, message, keyword, branch_ids).cast(_FINDING_TYPE)

        missing_keys = F.array_except(
            rule.try_cast("array<string>"), F.map_keys(node["value"].try_cast(_OBJECT))
        )
        branch_ids = F.transform(
            _listed(rule), lambda _, index: _child_id(node, keyword, index)
        )
        invalid_rule_checks = {
            "$ref": _resolve_ref(node, rule, root_schema).isNull(),
            "pattern": _regex_or_null(rule).isNull(),
        }
        is_unchecked = keyword.isin(_UNSUPPORTED_KEYWORDS) | _pick(
            keyword, invalid_rule_checks
        )
        findings = (
            F.when(
                keyword == "required",
                F.transform(
                    missing_keys, lambda name: make_finding(".%s: required", name)
                ),
            )
            .when(
                keyword.isin(*_COMBINATOR_KEYWORDS),
                F.array(make_finding(": %s", keyword, branch_ids=branch_ids)),
            )
            .when(
                is_unchecked,
                F.array(make_finding(": unchecked %s", keyword, F.lit(_ROOT_ID))),
            )
            .when(
                _violates_rule(node["value"], keyword, rule),
                F.array(make_finding(": %s", keyword)),
            )
        )
        return F.coalesce(findings, F.array())

    return F.flatten(F.transform(F.map_entries(node["schema"]), validate_keyword))


def _violates_rule(value: Column, keyword: Column, rule: Column) -> Column:
    """Check whether a value violates a rule. Return null if the keyword does not apply to the value's type."""
    canonical = _to_canonical_string(value)
    number = _number(value)
    bound = _number(rule)
    length = F.length(_string_or_null(value))
    items = value.try_cast(_ARRAY)
    keys = F.map_keys(value.try_cast(_OBJECT))
    quotient = F.try_divide(number, bound)
    type_checks = {
        "string": F.schema_of_variant(value) == "STRING",
        "object": keys.isNotNull(),
        "array": items.isNotNull(),
        "integer": number % 1 == 0,
        "number": number.isNotNull(),
        "boolean": F.schema_of_variant(value) == "BOOLEAN",
        "null": F.is_variant_null(value),
    }
    has_duplicates = F.array_size(
        F.array_distinct(F.transform(items, _to_canonical_string))
    ) < F.array_size(items)
    violation_checks = {
        "type": ~F.exists(
            _listed(rule),
            lambda name: _pick(name.try_cast("string"), type_checks).eqNullSafe(True),
        ),
        "enum": ~F.array_contains(
            F.transform(rule.try_cast(_ARRAY), _to_canonical_string), canonical
        ),
        "const": _to_canonical_string(rule) != canonical,
        "minimum": _is_greater(rule, value),
        "maximum": _is_greater(value, rule),
        "exclusiveMinimum": ~_is_greater(value, rule),
        "exclusiveMaximum": ~_is_greater(rule, value),
        "multipleOf": F.abs(quotient - F.rint(quotient)) > 1e-15 * F.abs(quotient),
        "minLength": length < bound,
        "maxLength": length > bound,
        "pattern": ~F.regexp_like(_string_or_null(value), _string_or_null(rule)),
        "minItems": F.array_size(items) < bound,
        "maxItems": F.array_size(items) > bound,
        "uniqueItems": (_to_canonical_string(rule) == "true") & has_duplicates,
        "minProperties": F.array_size(keys) < bound,
        "maxProperties": F.array_size(keys) > bound,
        "not allowed": F.lit(True),
    }
    return _pick(keyword, violation_checks)


def _resolve_combinators(findings: Column) -> Column:
    """Return root-level violations. Combinators are collected outermost first, so they are resolved in reverse."""

    def resolve(violations: Column, combinator: Column) -> Column:
        n_valid = F.size(F.array_except(combinator["options"], violations["option"]))
        is_violated = _pick(
            combinator["keyword"],
            {"anyOf": n_valid == 0, "oneOf": n_valid != 1, "not": n_valid > 0},
        )
        return F.when(is_violated, F.array_append(violations, combinator)).otherwise(
            violations
        )

    combinators = F.reverse(
        F.filter(findings, lambda finding: finding["options"].isNotNull())
    )
    violations = F.aggregate(
        combinators,
        F.filter(findings, lambda finding: finding["options"].isNull()),
        resolve,
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(violations, lambda violation: violation["option"] == _ROOT_ID)[
                "fault"
            ]
        )
    )


def _to_canonical_string(value: Column) -> Column:
    """Serialize a value canonically for equality checks. Strings skip JSON escaping because it is slow."""
    return F.coalesce(
        F.concat(F.lit('"'), _string_or_null(value)), F.to_json(value), F.lit("null")
    )


def _number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _is_greater(left: Column, right: Column) -> Column:
    """Check whether ``left > right``, comparing decimal digits when the numbers are equal as doubles."""

    def magnitude(number: Column) -> Column:
        return F.struct(
            F.length(F.substring_index(F.to_json(number), ".", 1)), F.to_json(number)
        )

    by_digits = F.when(_number(left) < 0, magnitude(left) < magnitude(right)).otherwise(
        magnitude(left) > magnitude(right)
    )
    return F.when(_number(left) == _number(right), by_digits).otherwise(
        _number(left) > _number(right)
    )


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _listed(rule: Column) -> Column:
    return F.coalesce(rule.try_cast(_ARRAY), F.array(rule))


def _regex_or_null(rule: Column) -> Column:
    """Return the regex if it compiles, otherwise null. Using an invalid pattern would fail the job."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), _string_or_null(rule)
    )
