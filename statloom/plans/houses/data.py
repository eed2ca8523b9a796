"""House sales table definition, column roles, and the jobs that load, clean and split the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.frames import col
from statloom.operators.cleaning import log_transform, remove_outliers_iqr
from statloom.operators.sampling import train_test_split
from statloom.operators.shaping import nullify_non_finite, select_features, union_all
from statloom.plans.splits import save_split
from statloom.runtime import spread
from statloom.sources.delimited import load_files, read_csv_unchecked, write_csv
from statloom.sources.deliveries import FileSource
from statloom.sources.store import ResultStore
from statloom.sources.tables import Table
from statloom.studies import RegressionStudy

HOUSE_SALES = Table(
    "house_sales",
    """
    id bigint, sale_date string, price double, bedrooms int, bathrooms double, sqft_living int, sqft_lot int,
    floors double, waterfront int, view_rating int, condition_rating int, grade int, sqft_above int,
    sqft_basement int, yr_built int, yr_renovated int, zipcode int, lat double, lon double,
    sqft_living15 int, sqft_lot15 int
    """,
)
HOUSE_FILES = FileSource("house_files")

PRICE_STUDY = RegressionStudy(
    target="price",
    numeric=("sqft_living", "bathrooms"),
    coded=("waterfront", "view_rating", "condition_rating", "grade"),
    identity=("id", "sale_date"),
    optional=("id", "sale_date", "zipcode"),
    histograms=(
        "price",
        "sqft_living",
        "bedrooms",
        "bathrooms",
        "floors",
        "sqft_above",
        "sqft_basement",
    ),
    boxes_by=("bedrooms", "bathrooms", "floors"),
)
FEATURES = (*PRICE_STUDY.numeric, *PRICE_STUDY.coded)


def read_complete_sales(
    spark: SparkSession, source: str, study: RegressionStudy = PRICE_STUDY
) -> DataFrame:
    """Read complete sales for the untransformed price model. Only the id, date and zipcode may be missing."""
    return study.complete(HOUSE_SALES.read(spark, source))


def read_log_price_sales(
    spark: SparkSession, source: str, study: RegressionStudy = PRICE_STUDY
) -> DataFrame:
    """Read complete sales with a positive price and add ``log_price`` for the log-price models."""
    return log_transform(
        read_complete_sales(spark, source, study), "price", "log_price"
    )


def house_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the incoming sales CSV files into a typed table and quarantine malformed records."""
    files = HOUSE_FILES.read(spark, source)
    return load_files(
        files, HOUSE_SALES.schema, ResultStore(spark, output), HOUSE_SALES.name
    ).drop("record_no")


def house_csv_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the sales to CSV and read them back with schema inference, as a downstream tool would.

    Integer columns are widened to bigint. Any column inferred as a different type is cast to its expected type.
    """
    with ResultStore(spark, output).publishing(HOUSE_SALES.csv_name) as export_dir:
        write_csv(
            nullify_non_finite(spread(HOUSE_SALES.read(spark, source))), export_dir
        )
    widened_schema = StructType.fromDDL(HOUSE_SALES.columns.replace(" int", " bigint"))
    return read_csv_unchecked(spark, export_dir).select(
        [col(field.name).cast(field.dataType) for field in widened_schema]
    )


def house_sales_with_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union the existing and incoming sales. ``file_name`` is null for existing rows."""
    return union_all(
        [HOUSE_SALES.read(spark, source), house_csv_load(spark, source, output)]
    )


def house_outlier_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove outliers, keeping the sales within the IQR bounds of every numeric column."""
    return remove_outliers_iqr(HOUSE_SALES.read(spark, source))


def house_log_design(spark: SparkSession, source: str) -> DataFrame:
    """Return the six features and the target of the log-price models, for use in other tools."""
    return select_features(
        read_log_price_sales(spark, source),
        FEATURES,
        PRICE_STUDY.coded,
        target="log_price",
    )


def house_train_test_split(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Create an exact 80/20 random train/test split, and save both sets with all columns."""
    split = train_test_split(
        HOUSE_SALES.read(spark, source), PRICE_STUDY.test_share, seed=seed
    )
    return save_split(split, ResultStore(spark, output)).select(
        "id", "sale_date", "price", "is_test"
    )


JOBS = (
    house_csv_load,
    house_csv_export,
    house_sales_with_deliveries,
    house_outlier_removal,
    house_log_design,
    house_train_test_split,
)
