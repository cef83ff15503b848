"""Tests for the Spark configuration defaults applied by the library."""

from tallyhouse.session import PARTITION_SIZE_CONF
from tallyhouse.sources.tables import read_table


def test_read_table_applies_partition_size_defaults_unless_already_set(spark, odd_dir):
    session = spark.newSession()
    for conf_key in PARTITION_SIZE_CONF:
        session.conf.unset(conf_key)
    read_table(session, odd_dir, "invoice_lines")
    assert {
        conf_key: session.conf.get(conf_key) for conf_key in PARTITION_SIZE_CONF
    } == PARTITION_SIZE_CONF

    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    read_table(session, odd_dir, "invoice_lines")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
