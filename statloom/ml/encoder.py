"""Imputation, scaling and one-hot encoding in one pipeline stage, with the category index stored as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import (
    quote_columns,
    col,
    make_names_unique,
    literal_array,
    alias_columns,
    create_local_df,
)
from statloom.functions.numbers import finite_or_null
from statloom.ml.persistence import TableModel
from statloom.operators.features import FeatureEncoder, aggregate_by_level
from statloom.operators.groups import number_rows
from statloom.operators.joins import join_lookup
from statloom.operators.shaping import floating_columns
from statloom.runtime import run_concurrently, limit
from statloom.sources.scratch import stash

_BYTES_PER_LEVEL = 32


class _EncoderParams(HasOutputCol):
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns to standardise",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to encode",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features")

    def getNumericCols(self) -> list[str]:
        return self.getOrDefault(self.numericCols)

    def getCategoricalCols(self) -> list[str]:
        return self.getOrDefault(self.categoricalCols)


class TabularEncoder(
    Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Encodes raw rows as sparse feature vectors in ``outputCol``.

    ``numericCols`` are mean-imputed and standardised using the population standard deviation. ``categoricalCols`` are
    mode-imputed (ties go to the lowest level) and one-hot encoded, with training levels indexed in ascending order.
    Unseen levels encode as all zeros. Levels are never collected to the driver, so there is no cardinality limit.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TabularEncoderModel:
        numeric_cols = self.getNumericCols()
        categorical_cols = self.getCategoricalCols()
        results = run_concurrently(
            dataset.sparkSession,
            {
                "scales": lambda: FeatureEncoder.fit(
                    dataset, numeric_cols, ()
                ).scaler.scales,
                "levels": lambda: _build_category_index(
                    dataset, categorical_cols, len(numeric_cols)
                ),
            },
        )
        agg_exprs = {
            "levels": F.count("*"),
            "mode": F.min_by("index", F.struct(-F.col("n"), "index")),
            "bytes": F.sum(F.octet_length("level") + _BYTES_PER_LEVEL),
        }
        category_stats = [
            row.asDict()
            for row in sorted(
                results["levels"]
                .groupBy("column")
                .agg(*alias_columns(agg_exprs))
                .collect()
            )
        ]
        model = TabularEncoderModel(
            results["levels"], scales=results["scales"], categories=category_stats
        )
        return self._copyValues(model._resetUid(self.uid))


class TabularEncoderModel(TableModel, _EncoderParams):
    """A fitted ``TabularEncoder``. ``table`` stores each level's ``column`` number, count ``n`` and vector ``index``."""

    scales = Param(
        Params._dummy(),
        "scales",
        "mean and deviation of each numeric column that had a value",
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "size and mode of each categorical column that had a level",
    )

    @property
    def numFeatures(self) -> int:
        """The size of the output feature vectors."""
        return len(self.getNumericCols()) + sum(
            stats["levels"] for stats in self.getOrDefault(self.categories)
        )

    def feature_names(self) -> DataFrame:
        """Return the ``feature`` name for each vector ``index``, e.g. ``num__price`` or ``cat__colour_red``."""
        numeric_features = enumerate(f"num__{name}" for name in self.getNumericCols())
        column_name = F.get(literal_array(self.getCategoricalCols()), "column")
        categorical_df = self.table.select(
            "index", F.concat(F.lit("cat__"), column_name, F.lit("_"), "level")
        )
        return create_local_df(
            self.table.sparkSession, numeric_features, "index int, feature string"
        ).union(categorical_df)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Encode rows, broadcasting small level lookups and using a skew-safe join for large ones unless streaming."""
        scales = self.getOrDefault(self.scales)
        float_cols = floating_columns(dataset)
        entries = [
            (F.lit(index), _score(name, scales[name]))
            for index, name in enumerate(self.getNumericCols())
        ]
        df = dataset
        broadcast_threshold = limit(dataset.sparkSession, "broadcastBytes")
        for stats in self.getOrDefault(self.categories):
            name = self.getCategoricalCols()[stats["column"]]
            *_, level_col, index_col = make_names_unique(
                [*df.columns, "_level", "_index"]
            )
            df = df.withColumn(level_col, _level(name, float_cols))
            lookup_df = (
                self.table.where(F.col("column") == stats["column"])
                .select("level", "index")
                .toDF(level_col, index_col)
            )
            if stats["bytes"] <= broadcast_threshold:
                df = df.join(F.broadcast(lookup_df), level_col, "left")
            else:
                df = (
                    df.join(lookup_df, level_col, "left")
                    if df.isStreaming
                    else join_lookup(df, lookup_df, [level_col], "left")
                )
            entries.append(
                (F.nvl2(level_col, index_col, F.lit(stats["mode"])), F.lit(1.0))
            )

        output_col = self.getOutputCol()
        vector = _sparse_vector(entries, self.numFeatures)
        vector_with_metadata = vector.alias(
            output_col, metadata={"ml_attr": {"num_attrs": self.numFeatures}}
        )
        return df.select(
            *quote_columns(dataset.drop(output_col).columns), vector_with_metadata
        )


def _build_category_index(
    df: DataFrame, columns: Sequence[str], first_index: int
) -> DataFrame:
    """Index the levels of all columns in one scan, ordered by column and then by value in the column's native type."""
    if not columns:
        return create_local_df(
            df.sparkSession, [], "column int, level string, n bigint, index int"
        )
    aliases = [f"c{i}" for i in range(len(columns))]
    categorical_df = df.select(quote_columns(columns)).toDF(*aliases)
    column_idx = F.coalesce(
        *[F.when(F.isnotnull(name), i) for i, name in enumerate(aliases)]
    )
    counts_df = aggregate_by_level(
        categorical_df, aliases, F.count("*").alias("n")
    ).withColumn("column", column_idx)
    indexed_df = number_rows(
        counts_df.where("column IS NOT NULL"), ["column", *aliases], "index"
    )
    level = F.coalesce(
        *[_level(name, floating_columns(categorical_df)) for name in aliases]
    )
    return stash(
        indexed_df.select(
            "column",
            level.alias("level"),
            "n",
            (F.col("index") + first_index - 1).alias("index"),
        )
    )


def _level(name: str, float_cols: Sequence[str]) -> Column:
    """Cast a categorical column to string. Adding zero normalises -0.0 to 0.0, matching ``groupBy`` semantics."""
    return (finite_or_null(name) + 0.0 if name in float_cols else col(name)).cast(
        "string"
    )


def _score(name: str, scale: Sequence[float] | None) -> Column:
    return (
        F.zeroifnull((finite_or_null(name) - scale[0]) / scale[1])
        if scale
        else F.lit(0.0)
    )


def _sparse_vector(entries: Sequence[tuple[Column, Column]], size: int) -> Column:
    """Build a sparse vector from (index, value) pairs in ascending index order, dropping null indices."""
    pairs = F.array(
        [
            F.struct(index.alias("index"), value.alias("value"))
            for index, value in entries
        ]
    )
    valid_pairs = F.filter(
        pairs.cast("array<struct<index: int, value: double>>"),
        lambda pair: pair["index"].isNotNull(),
    )
    fields = {
        "type": F.lit(0).cast("tinyint"),
        "size": F.lit(size),
        "indices": valid_pairs["index"],
        "values": valid_pairs["value"],
    }
    # Spark cannot cast a struct to VectorUDT, so use an identity UDF with that return type.
    return F.arrow_udf(lambda vectors: vectors, VectorUDT())(
        F.struct(*alias_columns(fields))
    )
