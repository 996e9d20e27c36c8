"""Check the disk usage of scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

from edgeframe.support.scratch import materialize


def test_small_ids_compress_to_under_four_bytes_each(spark):
    ids = materialize(
        spark.range(200_000).selectExpr("pmod(xxhash64(id), 10000000) AS id")
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in ids.inputFiles())
        / ids.count()
        < 4
    )
