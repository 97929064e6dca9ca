"""Reading source databases over JDBC in parallel partitions.

Each table is read as ``num_partitions`` range slices of a numeric or time
column, so executors pull disjoint parts at once; filters given as SQL
predicates and the projected columns are sent to the database.  Bounds for
the slices come from one pushed-down min/max query per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class TableRead:
    """How to read one table: a name or a query, its slicing column and filters."""

    name: str
    table: str | None = None
    query: str | None = None
    partition_column: str | None = None
    num_partitions: int = 8
    where: list[str] = field(default_factory=list)
    columns: list[str] | None = None

    def source(self) -> str:
        if self.query:
            return f"({self.query}) src"
        return self.table or self.name


def read_options(url: str, read: TableRead, bounds: tuple | None = None, user: str | None = None,
                 password: str | None = None, driver: str | None = None, fetch_size: int = 10000) -> dict:
    """The options of one partitioned JDBC read."""
    cols = ", ".join(read.columns) if read.columns else "*"
    where = " AND ".join(f"({w})" for w in read.where)
    base = read.source()
    dbtable = base if cols == "*" and not where else \
        f"(SELECT {cols} FROM {base}{' WHERE ' + where if where else ''}) q"
    options = {"url": url, "dbtable": dbtable, "fetchsize": str(fetch_size), "pushDownPredicate": "true"}
    if driver:
        options["driver"] = driver
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if read.partition_column and bounds and bounds[0] is not None and bounds[1] is not None:
        options.update({"partitionColumn": read.partition_column, "lowerBound": str(bounds[0]),
                        "upperBound": str(bounds[1]), "numPartitions": str(read.num_partitions)})
    return options


def column_bounds(spark: SparkSession, url: str, read: TableRead, **conn) -> tuple:
    """Lowest and highest value of the slicing column, computed by the database."""
    where = " AND ".join(f"({w})" for w in read.where)
    q = (f"(SELECT MIN({read.partition_column}) lo, MAX({read.partition_column}) hi FROM {read.source()}"
         f"{' WHERE ' + where if where else ''}) b")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", q)
    for k, v in conn.items():
        if v is not None:
            reader = reader.option(k, v)
    row = reader.load().first()
    return (row[0], row[1]) if row else (None, None)


def jdbc_source(spark: SparkSession, url: str, read: TableRead, **conn) -> DataFrame:
    """One table or query as a DataFrame read in parallel range slices."""
    bounds = column_bounds(spark, url, read, **conn) if read.partition_column else None
    options = read_options(url, read, bounds, **conn)
    return spark.read.format("jdbc").options(**options).load()


def ingest(spark: SparkSession, url: str, reads: list[TableRead], out: str, **conn) -> DataFrame:
    """Copy each table of one database to Parquet under ``out``/<name>.parquet.

    Returns (table_name, rows) for the copied tables, counted from the copies.
    """
    rows = []
    for read in reads:
        path = f"{out}/{read.name}.parquet"
        jdbc_source(spark, url, read, **conn).write.mode("overwrite").parquet(path)
        rows.append((read.name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# The tables each source database contributes, with the column each read is sliced on.
SOURCE_DATABASES = {
    "shop": [TableRead("products", partition_column="product_id"),
             TableRead("offers", partition_column="offer_id"),
             TableRead("sellers", partition_column="seller_id"),
             TableRead("order_lines", partition_column="line_id"),
             TableRead("special_prices", partition_column="special_id"),
             TableRead("reviews", partition_column="review_id"),
             TableRead("categories", partition_column="category_id", num_partitions=1),
             TableRead("product_categories", partition_column="product_id"),
             TableRead("settings", num_partitions=1)],
    "master_data": [TableRead("change_log", partition_column="log_id")],
    "places": [TableRead("places", partition_column="gid")],
}
