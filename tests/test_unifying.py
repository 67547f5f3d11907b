import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowrelay.jobs.unifying import UnifiedRides
from rowrelay.sources.month_files import read_published_files
from rowrelay.taxi import PICKUP_COLUMN, RIDE_COLUMNS
from tests.comparing import to_sorted_tuples


def test_infers_schema_per_file_and_quarantines_rows_with_cast_failures(
    spark, tmp_path
):
    pickup = datetime(2024, 9, 29, 3, 0, 0, 7)
    files = {
        "yellow_tripdata_2024-09.parquet": {
            "LPEP_pickup_datetime": [pickup],
            "trip_type": [1],
            "extra": [math.inf],
        },
        "green_tripdata_2023-01.parquet": {
            "payment_type": [2, math.nan, 2.5, 1],
            "VendorID": ["7", None, "1", "x"],
        },
        "green_tripdata_2023-13.parquet": {"vendorid": [1]},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    unified = UnifiedRides(spark, str(tmp_path / "unified")).build(str(tmp_path))

    assert to_sorted_tuples(
        unified.read(),
        "colour",
        "ym",
        "vendorid",
        "payment_type",
        PICKUP_COLUMN,
        "extra",
    ) == [
        ("green", "2023-01", None, None, None, None),
        ("green", "2023-01", 7, 2, None, None),
        ("yellow", "2024-09", None, None, pickup.replace(tzinfo=UTC), None),
    ]
    cast_failures = [
        row.misfits for row in unified.read("set_aside").orderBy("row_no").collect()
    ]
    assert cast_failures == [{"payment_type": "2.5"}, {"vendorid": "x"}]
    schema_diff_df = unified.read("differences").filter(
        "difference <> 'absent' OR column_name = 'extra'"
    )
    assert to_sorted_tuples(schema_diff_df.drop("file_name")) == [
        ("extra", "absent", None),
        ("payment_type", "retyped", "double"),
        (PICKUP_COLUMN, "retyped", "timestamp_ntz"),
        ("trip_type", "dropped", "bigint"),
        ("vendorid", "retyped", "string"),
    ]
    assert (tmp_path / "unified/rides/colour=green/ym=2023-01").is_dir()
    with pytest.raises(Exception, match="values that misfit"):
        read_published_files(spark, str(tmp_path), "green", ["2023-01"]).collect()


def test_loads_file_with_all_columns_typed_as_string(spark, tmp_path):
    string_table = pa.table(dict.fromkeys(RIDE_COLUMNS, pa.nulls(1, pa.string())))
    pq.write_table(string_table, tmp_path / "green_tripdata_2024-01.parquet")
    assert (
        UnifiedRides(spark, str(tmp_path / "unified"))
        .build(str(tmp_path))
        .read()
        .count()
        == 1
    )
