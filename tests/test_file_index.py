"""Searches open only files that can hold a wanted value, and miss none."""

import glob
import os

from pregao.sources import file_index
from pregao.sources.raw import append_raw, write_raw


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "cod string, part string, data_particao string").coalesce(1)


def test_only_matching_files_are_opened(spark, tmp_path):
    path, index = f"{tmp_path}/raw", f"{tmp_path}/index"
    days = ["2025-01-02", "2025-01-03", "2025-01-06"]
    write_raw(_rows(spark, ("A3", "1", days[0]), ("A3", "1", days[0]), ("B3", "2", days[0]), ("B3", "3", days[1]), (None, "4", days[2]), ("", "5", days[2])), path)
    wanted = file_index.one_day_values(spark, path, index, "cod")
    assert sorted(r["cod"] for r in wanted.collect()) == ["", "A3"]
    found = file_index.rows_with(spark, path, index, "cod", wanted)
    assert (found.files_opened, found.files_in_total) == (2, 3)
    assert sorted(map(tuple, found.rows.collect())) == [("", "5", days[2]), ("A3", "1", days[0]), ("A3", "1", days[0])]

    append_raw(_rows(spark, ("A3", "6", days[1])), path)  # a file is added
    write_raw(_rows(spark, ("C3", "7", days[2])), path)  # and one is replaced
    assert file_index.renew_index(spark, path, index, "cod") == 2 and file_index.renew_index(spark, path, index, "cod") == 0
    again = lambda *values: file_index.rows_with(spark, path, index, "cod", spark.createDataFrame([(v,) for v in values], "cod string"))
    assert sorted(r["part"] for r in again("A3", "C3", "").rows.collect()) == ["1", "1", "6", "7"]
    assert again("nowhere").rows.collect() == [] and again("nowhere").files_opened == 0


def test_other_files_are_never_read(spark, tmp_path):
    path, index = f"{tmp_path}/raw", f"{tmp_path}/index"
    write_raw(_rows(spark, ("A3", "1", "2025-01-02"), ("B3", "2", "2025-01-03")), path)
    file_index.renew_index(spark, path, index, "cod")
    # Damage the other file in a way that its size and time don't show.
    other = glob.glob(f"{path}/data_particao=2025-01-03/*.parquet")[0]
    state = os.stat(other)
    with open(other, "r+b") as file:
        file.write(bytes(state.st_size))
    os.utime(other, ns=(state.st_atime_ns, state.st_mtime_ns))
    found = file_index.rows_with(spark, path, index, "cod", spark.createDataFrame([("A3",)], "cod string"))
    assert [tuple(r) for r in found.rows.collect()] == [("A3", "1", "2025-01-02")]
