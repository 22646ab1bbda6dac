"""Table definitions and shared conventions for the shop jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.files import ManagedFolder
from kinfold.jobs.run import Run
from kinfold.plans.relations import Catalogue, Relation
from kinfold.plans.seeds import Seed, parse_listed_numbers
from kinfold.sources.base import FolderSource
from kinfold.sources.store import TableStore
from kinfold.sources.warehouse import Warehouse

# Spark config key for the persistent location of archives and logs.
OUTPUT_ROOT_CONF = "spark.kinfold.outputRoot"
BUSINESS_TABLES = (
    "customers",
    "customer_orders",
    "orderdetails",
    "payments",
    "refunds",
    "products",
)

ORDERS_OF_CUSTOMER = Relation.on("customers", "customer_orders", "customerid")
LINES_OF_ORDER = Relation.on("customer_orders", "orderdetails", "orderid")
PAYMENTS_OF_ORDER = Relation.on("customer_orders", "payments", "orderid")
REFUNDS_OF_ORDER = Relation.on("customer_orders", "refunds", "orderid")
REFUNDS_OF_PAYMENT = Relation.on("payments", "refunds", "paymentid")
REFUNDS_OF_LINE = Relation.on("orderdetails", "refunds", "orderid", "linenumber")
LINES_OF_PRODUCT = Relation.on("products", "orderdetails", "productid")

# Break ties between versions of an order with the same arrival time; the highest value wins.
ORDER_TIEBREAKERS = ("status", "total", "customerid", "orderedat")


class Shop:
    """The shop dataset, read from a folder. `tables` is the subset that cascades operate on."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Iterable[str] = BUSINESS_TABLES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = self.source(*tables)

    def source(self, *names: str) -> FolderSource:
        return FolderSource(self.spark, self.data_dir, only=names)

    def read(self, name: str) -> DataFrame:
        return (self.tables if name in self.tables else self.source(name))[name]

    @cached_property
    def catalogue(self) -> Catalogue:
        """The shop's relation catalogue. All keys are BIGINT."""
        return Catalogue.load(
            self.read("table_relations"), self.tables, key_types=["bigint"]
        )

    @property
    def relations(self) -> list[Relation]:
        return list(self.catalogue.relations)

    def seed(self, table: str, column: str, value: object) -> Seed:
        return Seed.equals(self.tables, table, column, value)

    def listed(self, list_name: str) -> Seed:
        """Return a seed for the customers whose customer number is in the named key list."""
        customer_numbers = parse_listed_numbers(
            self.read("key_lists"), list_name, "customernumber"
        )
        return Seed.among(self.tables, "customers", customer_numbers)

    @cached_property
    def work_dir(self) -> str:
        """A new folder for all job output, under `OUTPUT_ROOT_CONF` if set, otherwise in scratch space."""
        if root := self.spark.conf.get(OUTPUT_ROOT_CONF, None):
            return ManagedFolder(self.spark, root, "shop-").path
        return scratch.new_folder(self.spark, "shop").path

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.tables, f"{self.work_dir}/warehouse")

    def run(
        self, run_id: int = 1, archive_schema: str = "archive", **options: object
    ) -> Run:
        """Create a run that defaults to full table rewrites, since most shop seeds touch every file."""
        return Run(
            self.warehouse,
            run_id,
            archive_schema,
            **{"changed_files_only": False, **options},
        )

    def store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.work_dir}/{name}")


def as_edges(row_links: DataFrame) -> DataFrame:
    return row_links.select(
        F.col("fromnode").alias("src"),
        F.col("tonode").alias("dst"),
        F.col("costs").alias("cost"),
    )


def key_by_referenceid(report: DataFrame) -> DataFrame:
    """Rename `relation_id` to `referenceid` to match the key of the shop's catalogue table."""
    return report.withColumnRenamed("relation_id", "referenceid")
