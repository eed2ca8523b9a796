"""Fingerprint a DataFrame to identify it across runs without reading its rows."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from statloom.sources.files import escape_glob

# Expressions whose results are not determined by the serialised plan: UDFs, the current time, and subqueries.
_NONDETERMINISTIC_PATTERN = re.compile(
    r'"class":"[\w.]*(UDF|UDTF|UDAF|Current[A-Z]|Now|LocalTimestamp|Subquery|\.Exists)\w*"'
)
_LINEAGE_KEY = "statloom.origin"
_JVM_ID_PATTERN = re.compile(r'"jvmId":"[^"]*"')


def compute_input_fingerprint(df: DataFrame) -> str | None:
    """Hash a DataFrame's logical plan and the paths, sizes and modification times of its input files.

    Returns None if these do not determine the rows, as with in-memory data or UDF output.
    """
    plan = df._jdf.queryExecution().analyzed()
    plan_json = _JVM_ID_PATTERN.sub("", plan.canonicalized().toJSON())
    leaves = list(_iter_plan_leaves(plan))
    lineage_tags = list(map(_origin, leaves))
    if not plan.deterministic() or len(
        _NONDETERMINISTIC_PATTERN.findall(plan_json)
    ) > sum(map(bool, lineage_tags)):
        return None
    sources = [
        tag or _describe_source(df.sparkSession, leaf)
        for leaf, tag in zip(leaves, lineage_tags)
    ]
    return (
        None
        if None in sources
        else hashlib.sha256(
            repr([plan_json, df.schema.json(), sources]).encode()
        ).hexdigest()
    )


def with_lineage(schema: StructType, lineage_tag: str | None) -> StructType:
    """Attach a lineage tag, if given, to a ``mapInArrow`` output schema.

    The tag, such as an upstream fingerprint, must fully determine the output rows.
    """
    first, *rest = schema
    tagged_field = StructField(
        first.name, first.dataType, first.nullable, {_LINEAGE_KEY: lineage_tag}
    )
    return StructType([tagged_field, *rest]) if lineage_tag else schema


def _origin(step: JavaObject) -> str | None:
    if _get_class_name(step) != "MapInArrow":
        return None
    metadata = step.output().head().metadata()
    child_schema = step.child().schema().json()
    return (
        metadata.getString(_LINEAGE_KEY)
        if metadata.contains(_LINEAGE_KEY) and _LINEAGE_KEY not in child_schema
        else None
    )


def _iter_plan_leaves(step: JavaObject) -> Iterator[JavaObject]:
    """Yield the leaf nodes of a plan, treating any node with a lineage tag as a leaf."""
    children = step.children()
    if children.isEmpty() or _origin(step):
        yield step
    else:
        for index in range(children.size()):
            yield from _iter_plan_leaves(children.apply(index))


def _get_class_name(value: JavaObject) -> str:
    return value.getClass().getSimpleName()


def _describe_source(spark: SparkSession, leaf: JavaObject) -> list | None:
    """Return the source metadata that the serialised plan omits, or None for an unsupported source."""
    if _get_class_name(leaf) == "Range":
        return []
    if (
        _get_class_name(leaf) != "LogicalRelation"
        or _get_class_name(relation := leaf.relation()) != "HadoopFsRelation"
    ):
        return None
    root_paths = [
        escape_glob(root)
        for root in relation.location().rootPaths().mkString("\0").split("\0")
    ]
    files_df = spark.read.load(root_paths, "binaryFile", recursiveFileLookup=True)
    files_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return [
        relation.toString(),
        relation.options().toString(),
        relation.schema().json(),
        files_hash,
    ]
