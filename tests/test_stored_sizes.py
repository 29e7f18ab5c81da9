"""Tables must be compact on disk because a refresh writes every row several times."""

from loanloom.sources.files import get_size_bytes
from loanloom.sources.tables import write_table

N_ROWS = 200_000


def statuses(spark):
    return spark.range(0, N_ROWS, 1, 1).selectExpr(
        "id AS row_id", "id DIV 40 AS sk_id_bureau", "-(id % 40) AS months_balance"
    )


def test_sequential_ids_compress_to_under_one_byte_per_row(spark, tmp_path):
    stored = write_table(statuses(spark), str(tmp_path), "statuses")
    assert stored.count() == N_ROWS and statuses(spark).exceptAll(stored).isEmpty()
    assert get_size_bytes(spark, str(tmp_path)) < N_ROWS
