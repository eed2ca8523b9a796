"""Customer table definition, column groups, and the jobs that load, encode and resample the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.dates import age_from_year, parse_date
from statloom.functions.numbers import row_sum, snap_to_zero
from statloom.operators.cleaning import drop_missing, filter_binary_labels
from statloom.operators.features import GapFiller, IndicatorEncoder, Scaler
from statloom.operators.joins import join_lookup
from statloom.operators.sampling import (
    balanced_weight,
    class_sizes,
    oversample,
    positive_weight,
    train_test_split,
)
from statloom.operators.shaping import drop_columns
from statloom.plans.splits import save_split
from statloom.sources.delimited import load_files
from statloom.sources.deliveries import FileSource
from statloom.sources.store import ResultStore
from statloom.sources.tables import Table

CAMPAIGN_CUSTOMERS = Table(
    "campaign_customers",
    """
    id bigint, year_birth int, education string, marital_status string, income double, kidhome int,
    teenhome int, dt_customer string, recency int, complain int, mnt_wines int, mnt_fruits int,
    mnt_meat_products int, mnt_fish_products int, mnt_sweet_products int, mnt_gold_prods int,
    num_deals_purchases int, accepted_cmp1 int, accepted_cmp2 int, accepted_cmp3 int, accepted_cmp4 int,
    accepted_cmp5 int, response int, num_web_purchases int, num_catalog_purchases int,
    num_store_purchases int, num_web_visits_month int, z_cost_contact int, z_revenue int
    """,
    sep="\t",
    date_format="dd-MM-yyyy",
)
CAMPAIGN_FILES = FileSource("campaign_files", sep=CAMPAIGN_CUSTOMERS.sep)

LABEL = "complain"
CATEGORICAL = ("education", "marital_status")
# Column groups: spending, accepted campaign offers, and purchases and visits per channel.
SPENDING = (
    "mnt_wines",
    "mnt_fruits",
    "mnt_meat_products",
    "mnt_fish_products",
    "mnt_sweet_products",
    "mnt_gold_prods",
)
CAMPAIGN_COLUMNS = (
    "accepted_cmp1",
    "accepted_cmp2",
    "accepted_cmp3",
    "accepted_cmp4",
    "accepted_cmp5",
    "response",
)
CHANNEL_COLUMNS = (
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_visits_month",
)
# Features for K-Means and DBSCAN, followed by the numeric features for the complaint models.
BEHAVIOUR_COLUMNS = (
    "income",
    "kidhome",
    "teenhome",
    *SPENDING,
    "num_deals_purchases",
    *CHANNEL_COLUMNS,
)
NUMERIC_COLUMNS = (
    *BEHAVIOUR_COLUMNS,
    "recency",
    *CAMPAIGN_COLUMNS,
    "age",
    "total_children",
    "total_spent",
)


def with_derived_columns(customers: DataFrame) -> DataFrame:
    """Parse the enrolment date, add age, total children and total spending, and drop the bookkeeping columns."""
    is_parsed = ("dt_customer", "date") in customers.dtypes
    return drop_columns(customers, ["z_cost_contact", "z_revenue"]).withColumns(
        {
            "dt_customer": (
                F.col("dt_customer")
                if is_parsed
                else parse_date("dt_customer", day_first=True)
            ),
            "age": age_from_year("year_birth"),
            "total_children": row_sum(["kidhome", "teenhome"]),
            "total_spent": row_sum(SPENDING, skip_missing=True),
        }
    )


def fit_income_imputer(customers: DataFrame) -> GapFiller:
    """Fit an imputer that fills missing incomes with the median."""
    return GapFiller.fit(customers, median=["income"])


def prepare_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the customer table, impute missing incomes and add the derived columns."""
    customers = CAMPAIGN_CUSTOMERS.read(spark, source)
    return with_derived_columns(fit_income_imputer(customers).transform(customers))


def read_labelled_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw customer rows that have a valid binary complaint label."""
    return filter_binary_labels(CAMPAIGN_CUSTOMERS.read(spark, source), LABEL)


def load_customer_files(
    spark: SparkSession, source: str, store: ResultStore
) -> DataFrame:
    """Load well-formed records into ``loaded_customers``, with their delivery time and source file metadata."""
    files = CAMPAIGN_FILES.read(spark, source, dated=True)
    schema = StructType.fromDDL(
        CAMPAIGN_CUSTOMERS.columns.replace("dt_customer string", "dt_customer date")
    )
    return load_files(
        files,
        schema,
        store,
        "loaded_customers",
        sep=CAMPAIGN_CUSTOMERS.sep,
        day_first=True,
    )


def campaign_tsv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the incoming TSV files into a typed table and quarantine malformed records.

    Returns all accepted records. Also writes a customer table deduplicated by id, so that ``output`` can be the
    source of the other customer jobs. The latest record is kept, ordered by delivery time, then file name,
    then record number. Superseded records and those with a null id are listed in ``customers_set_aside``.
    """
    store = ResultStore(spark, output)
    order_columns = ["delivered_at", "file_name", "record_no"]
    records = load_customer_files(spark, source, store)
    latest = records.groupBy("id").agg(F.max(F.struct(order_columns)).alias("latest"))
    reject_reason = F.when(F.isnull("id"), "no id").when(
        F.struct(order_columns) != F.col("latest"), "superseded"
    )
    flagged = join_lookup(records, latest, ["id"]).withColumn("reason", reject_reason)
    store.write_all(
        {
            CAMPAIGN_CUSTOMERS.name: lambda: flagged.where("reason IS NULL").select(
                records.columns
            ),
            "customers_set_aside": lambda: flagged.where("reason IS NOT NULL").select(
                *order_columns, "id", "reason"
            ),
        }
    )
    return records.drop("delivered_at", "record_no")


def customer_dummy_encoding(spark: SparkSession, source: str) -> DataFrame:
    """One-hot encode education and marital status, one row per customer and level, dropping each first level."""
    customers = CAMPAIGN_CUSTOMERS.read(spark, source)
    return IndicatorEncoder.fit(customers, CATEGORICAL, drop_first=True).stack(
        customers, keep=["id"]
    )


def customer_standard_scores(spark: SparkSession, source: str) -> DataFrame:
    """Standardise the behaviour columns so that no feature dominates distance calculations."""
    behaviour = drop_missing(
        prepare_customers(spark, source).select("id", *BEHAVIOUR_COLUMNS)
    )
    z_scores = Scaler.fit(behaviour, BEHAVIOUR_COLUMNS).scores()
    return behaviour.withColumns(
        {name: snap_to_zero(z_score) for name, z_score in z_scores.items()}
    )


def customer_stratified_split(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Create a 75/25 train/test split stratified by complaint label, and save both sets with all columns."""
    split = train_test_split(
        read_labelled_customers(spark, source),
        0.25,
        key=["id"],
        stratify=LABEL,
        seed=seed,
    )
    return save_split(split, ResultStore(spark, output)).select("id", LABEL, "is_test")


def complaint_oversample(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Randomly oversample the minority class to balance the classes, and save the result with all columns."""
    resampled = oversample(
        read_labelled_customers(spark, source), LABEL, key=["id"], seed=seed
    )
    return (
        ResultStore(spark, output)
        .write("oversampled", resampled)
        .select("id", LABEL, "is_copy")
    )


def complaint_class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's balanced and positive-class training weights to offset class imbalance."""
    customers = read_labelled_customers(spark, source).select("id", LABEL)
    sizes = class_sizes(customers, LABEL)
    return customers.withColumns(
        {
            "balanced_weight": balanced_weight(LABEL, sizes),
            "positive_weight": positive_weight(LABEL, sizes),
        }
    )


JOBS = (
    campaign_tsv_load,
    customer_dummy_encoding,
    customer_standard_scores,
    customer_stratified_split,
    complaint_oversample,
    complaint_class_weights,
)
