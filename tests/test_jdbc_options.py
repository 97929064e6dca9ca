"""Partitioned JDBC read options (no database is contacted)."""

from docsync.sources.jdbc import SOURCE_DATABASES, TableRead, read_options


def test_partitioned_read_with_pushed_filter():
    read = TableRead("offers", partition_column="offer_id", num_partitions=16,
                     where=["status = 1"], columns=["offer_id", "product_id"])
    opts = read_options("jdbc:db://example/shop", read, bounds=(1, 1000))
    assert opts["dbtable"] == "(SELECT offer_id, product_id FROM offers WHERE (status = 1)) q"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == \
        ("offer_id", "1", "1000", "16")


def test_unbounded_read_is_single_slice():
    opts = read_options("jdbc:db://example/shop", TableRead("settings"))
    assert opts["dbtable"] == "settings" and "partitionColumn" not in opts


def test_every_source_table_is_planned():
    names = {r.name for reads in SOURCE_DATABASES.values() for r in reads}
    assert {"products", "offers", "order_lines", "change_log", "places"} <= names
