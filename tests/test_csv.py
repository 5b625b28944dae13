"""Delivered CSV text must come back without a changed value, and wrong text must fail."""

import struct

import pytest
from pyspark.sql import types as T

from riskspark.sources.csvtext import FORMAT, read_csv_table
from riskspark.sources.tables import SchemaMismatch

DECLARED = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("n", T.IntegerType()),
                         T.StructField("t", T.StringType())])


def read(spark, folder, text, declared=DECLARED):
    folder.mkdir(exist_ok=True)
    (folder / "part.csv").write_bytes(text.encode())
    return read_csv_table(spark, str(folder), declared)


def test_columns_in_any_order_with_odd_texts(spark, tmp_path):
    # made-up values with everything that CSV readers tend to change
    text = 't,extra,n,id,x\n" a, ""b""\r\n\\n ",1,,1,0.1\n"",2,7,2,\n,3,-7,3,1e-320\n \\ é ,"",0,4,NaN\n'
    rows = sorted(map(tuple, read(spark, tmp_path / "in", text).collect()))
    assert rows[:3] == [(1, 0.1, None, ' a, "b"\r\n\\n '), (2, None, 7, ""), (3, 1e-320, -7, None)]
    assert rows[3][0] == 4 and rows[3][1] != rows[3][1] and rows[3][3] == " \\ é "


def test_written_doubles_return_to_the_last_bit(spark, tmp_path):
    values = [0.1 + 0.2, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, 123456789.123456789, 2.0**-1074 * 3]
    df = spark.createDataFrame([(i, v, i, '"' * i) for i, v in enumerate(values)], DECLARED)
    df.write.options(**FORMAT).csv(str(tmp_path / "out"))
    back = sorted(read_csv_table(spark, str(tmp_path / "out"), DECLARED).collect())
    assert [struct.pack("<d", r.x) for r in back] == [struct.pack("<d", v) for v in values]
    assert [r.t for r in back] == ['"' * i for i in range(len(values))]


def test_missing_and_repeated_columns_fail_at_once(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="missing column n"):
        read(spark, tmp_path / "a", "id,x,t\n1,2,3\n")
    with pytest.raises(SchemaMismatch, match="repeated column x"):
        read(spark, tmp_path / "b", "id,x,x,n,t\n1,2,3,4,5\n")


@pytest.mark.parametrize("line", ["1,2,3.5,a", "1,two,3,a", "9999999999999999999,2,3,a", "1,2,3", "1,2,3,a,b"])
def test_values_that_do_not_fit_fail_the_job(spark, tmp_path, line):
    with pytest.raises(Exception, match="(?i)malformed"):
        read(spark, tmp_path / "in", f"id,x,n,t\n{line}\n").collect()
