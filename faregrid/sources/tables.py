"""Loading the stored tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.sources.schemas import OLD_NAMES, SCHEMAS
from faregrid.sources.sinks import committed_copy


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, location: str | list[str], name: str) -> str:
    """Where the newest copy of a table is.

    ``location`` is one folder or several, newest first: what jobs wrote comes
    before the tables they read, and a table that no job changed is taken from
    the older folder. Copies that a stopped run left unfinished don't count.
    """
    folders = [location] if isinstance(location, str) else location
    for folder in folders:
        written = committed_copy(spark, table_path(folder, name))
        if written:
            return written
    return table_path(folders[-1], name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with declared types.

    Names match ignoring case; a declared column may also come from one of its
    older names. Declared columns the data lacks become typed nulls, and
    columns that are not declared are dropped. This is a single projection, so
    Catalyst still prunes unused columns down to the scan.
    """
    schema = SCHEMAS[table]
    by_lower = {c.lower(): c for c in df.columns}
    old = {v: k for k, v in OLD_NAMES.get(table, {}).items()}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None and field.name in old:
            source = by_lower.get(old[field.name].lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one stored table and conform it to its declared schema."""
    return conform(spark.read.parquet(find_table(spark, location, name)), name)


class Tables:
    """Lazily loaded bundle of the ticketing tables stored under ``location``.

    Several folders, newest first, let one job follow another (``find_table``).
    """

    def __init__(self, spark: SparkSession, location: str | list[str]):
        self.spark = spark
        self.location = location

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.location, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.load("users")

    @cached_property
    def routes(self) -> DataFrame:
        return self.load("routes")

    @cached_property
    def route_stops(self) -> DataFrame:
        return self.load("route_stops")

    @cached_property
    def vehicles(self) -> DataFrame:
        return self.load("vehicles")

    @cached_property
    def promo_codes(self) -> DataFrame:
        return self.load("promo_codes")

    @cached_property
    def schedules(self) -> DataFrame:
        return self.load("schedules")

    @cached_property
    def bookings(self) -> DataFrame:
        return self.load("bookings")

    @cached_property
    def seat_holds(self) -> DataFrame:
        return self.load("seat_holds")

    @cached_property
    def waitlist(self) -> DataFrame:
        return self.load("waitlist")

    @cached_property
    def ticket_listings(self) -> DataFrame:
        return self.load("ticket_listings")

    @cached_property
    def ticket_transfers(self) -> DataFrame:
        return self.load("ticket_transfers")

    @cached_property
    def action_requests(self) -> DataFrame:
        return self.load("action_requests")

    @cached_property
    def payments(self) -> DataFrame:
        return self.load("payments")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.load("notifications")

    @cached_property
    def ticket_exchange(self) -> DataFrame:
        return self.load("ticket_exchange")

    @cached_property
    def api_requests(self) -> DataFrame:
        return self.load("api_requests")


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def load_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, num_partitions: int = 1,
                    bounds: tuple | None = None, table: str | None = None) -> DataFrame:
    """Read one table from a live database over JDBC and conform it.

    ``name`` is the table name in the database and ``table`` the declared
    table it holds (default: the same name). With ``partition_column`` and ``bounds``
    the read is split into ``num_partitions`` range queries, so a big table
    is not pulled through a single connection. Needs the database's JDBC
    driver on the classpath.
    """
    reader = spark.read.options(**(properties or {}))
    if partition_column and bounds:
        df = reader.jdbc(url, name, column=partition_column, lowerBound=bounds[0],
                         upperBound=bounds[1], numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, name)
    return conform(df, table or name)
