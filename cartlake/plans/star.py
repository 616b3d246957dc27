"""A sales fact table with product, customer and date dimensions, as plain tables for reporting tools."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.operators.skew import running_totals
from cartlake.schema import EVENT_KEY
from cartlake.session import run_concurrently
from cartlake.sources.folders import union_by_name
from cartlake.sources.location import Location
from cartlake.sources.tables import finish_swap, table_overwrite
from cartlake.workspace import materialize, release

# The first column of each dimension is its primary key.
DIMENSION_SCHEMAS = {
    "dim_product": """
        product_key bigint, product_id bigint, in_catalog boolean, product_name string, aisle string, department string
    """,
    "dim_customer": "customer_key bigint, user_id bigint, first_sales_date date",
    "dim_date": "date_key int, sales_date date, week_start date",
}
FACT_TABLE = "fact_sales"
_SCHEMAS = DIMENSION_SCHEMAS | {FACT_TABLE: """
        order_id bigint, add_to_cart_order int, product_key bigint, customer_key bigint, date_key int,
        order_hour_of_day int, reordered int
    """}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension."""


class SalesStarSchema:
    """Loads silver into the star schema. Surrogate keys are stable, and events already loaded are skipped.

    Dimensions are overwritten before facts are appended, so facts are never orphaned
    and an interrupted load is completed by the next run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Location(spark, root)

    def table(self, name: str) -> DataFrame:
        """Read a dimension or the fact table. The result is empty before the first load."""
        if not (self._root / name).exists():
            return self._spark.createDataFrame([], _SCHEMAS[name]).limit(0)
        return self._spark.read.schema(_SCHEMAS[name]).parquet((self._root / name).path)

    def read(self) -> DataFrame:
        """Return the facts joined to all three dimensions."""
        joined = self.table(FACT_TABLE)
        for dimension in map(self.table, DIMENSION_SCHEMAS):
            joined = joined.join(dimension, dimension.columns[0])
        return joined

    def load(
        self,
        silver: DataFrame,
        products: DataFrame,
        aisles: DataFrame,
        departments: DataFrame,
    ) -> None:
        """Load full or incremental silver data with the current catalog, then check referential integrity."""
        for name in DIMENSION_SCHEMAS:
            finish_swap(self._root / name)
        sales_date = utc_date("ingestion_timestamp").alias("sales_date")
        sales = materialize(
            silver.select(
                *EVENT_KEY, "user_id", "order_hour_of_day", "reordered", sales_date
            )
        )
        catalog = products.join(aisles, "aisle_id", "left").join(
            departments, "department_id", "left"
        )
        loaders = (
            partial(self._load_products, catalog),
            self._load_customers,
            self._load_dates,
        )
        run_concurrently(self._spark, *(partial(loader, sales) for loader in loaders))

        keyed_sales = sales.join(self.table("dim_product"), "product_id").join(
            self.table("dim_customer"), "user_id"
        )
        facts = self.table(FACT_TABLE)
        new_facts = keyed_sales.join(
            facts, ["order_id", "product_key", "add_to_cart_order"], "left_anti"
        )
        new_facts.select("*", _date_key()).select(facts.columns).write.mode(
            "append"
        ).parquet((self._root / FACT_TABLE).path)
        release(sales)
        self.check()

    def check(self) -> None:
        """Raise `ReferentialIntegrityError` unless each fact row matches exactly one row in each dimension."""
        facts, violations = self.table(FACT_TABLE), []
        for name in DIMENSION_SCHEMAS:
            key = self.table(name).columns[0]
            all_keys = facts.select(key, F.lit(0).alias("rows")).union(
                self.table(name).select(key, F.lit(1))
            )
            invalid_keys = (
                all_keys.groupBy(key)
                .agg(F.sum("rows").alias("rows"))
                .filter("rows != 1")
            )
            violations.append(
                invalid_keys.select(
                    F.lit(name).alias("dimension"), F.col(key).alias("key"), "rows"
                )
            )
        if violation := union_by_name(violations).first():
            raise ReferentialIntegrityError(
                f"{violation.dimension} has {violation.rows} rows for the key {violation.key}"
            )

    def _load_products(self, catalog: DataFrame, sales: DataFrame) -> None:
        combined = union_by_name(
            [
                self.table("dim_product"),
                catalog.select("product_id"),
                sales.select("product_id"),
            ]
        )
        members = combined.groupBy("product_id").agg(
            F.max("product_key").alias("product_key")
        )
        enriched = members.join(
            catalog.withColumn("in_catalog", F.lit(True)), "product_id", "left"
        )
        self._store_with_keys("dim_product", enriched.fillna({"in_catalog": False}))

    def _load_customers(self, sales: DataFrame) -> None:
        combined = union_by_name(
            [
                self.table("dim_customer"),
                sales.selectExpr("user_id", "sales_date AS first_sales_date"),
            ]
        )
        min_exprs = (
            F.min(name).alias(name) for name in ("customer_key", "first_sales_date")
        )
        self._store_with_keys(
            "dim_customer", combined.groupBy("user_id").agg(*min_exprs)
        )

    def _load_dates(self, sales: DataFrame) -> None:
        combined = (
            self.table("dim_date")
            .select("sales_date")
            .union(sales.select("sales_date"))
        )
        date_spine = combined.select(
            F.explode(F.sequence(F.min("sales_date"), F.max("sales_date"))).alias(
                "sales_date"
            )
        )
        week_start = F.next_day(F.date_sub("sales_date", 7), "Sunday").alias(
            "week_start"
        )
        table_overwrite(
            date_spine.select(_date_key(), "sales_date", week_start),
            (self._root / "dim_date").path,
        )

    def _store_with_keys(self, name: str, members: DataFrame) -> None:
        """Assign surrogate keys to new members, continuing from the current maximum, and overwrite the dimension."""
        existing = self.table(name)
        surrogate_key, natural_key = existing.columns[:2]
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
        numbered = running_totals(
            members, [], [natural_key], newcomer=F.isnull(surrogate_key).cast("long")
        )
        keyed_members = numbered.withColumn(
            surrogate_key, F.coalesce(surrogate_key, max_key + F.col("newcomer"))
        )
        table_overwrite(
            keyed_members.select(existing.columns), (self._root / name).path
        )


def _date_key() -> Column:
    return F.expr(
        "year(sales_date) * 10000 + month(sales_date) * 100 + day(sales_date) AS date_key"
    )
