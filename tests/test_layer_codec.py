"""Tests for the Parquet compression codec used when writing a layer."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.layers import overwrite_layer
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("setting", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_layer_uses_zstd_unless_session_sets_codec(spark, tmp_path, setting, codec):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.parquet.compression.codec", setting)
    assert_rows_equal(
        overwrite_layer(session.range(2).coalesce(1), str(tmp_path)), [(0,), (1,)]
    )
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.glob("part-*")
    } == {codec}
