"""Values at the edge of what the column functions take."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.structured import to_csv_line
from tessera.functions.temporal import epoch_ms_to_day, epoch_seconds_year
from tessera.ml.features import libsvm_entries
from tessera.sources.catalog import create_delimited_table


def test_outer_white_space_survives_csv(spark):
    rows = spark.createDataFrame([(" a\t", "b ")], "x string, y string")
    assert rows.select(to_csv_line("x", "y")).first()[0] == " a\t,b "


def test_outer_white_space_survives_delimited_table(spark):
    name = create_delimited_table(spark, "edge_values", "padded", "x string, y string")
    spark.createDataFrame([(" a ", None)], "x string, y string").write.insertInto(name)
    assert tuple(spark.table(name).first()) == (" a ", None)


def test_far_dates_are_null(spark):
    row = spark.range(1).select(epoch_ms_to_day(F.lit(9 * 10**18), "+08:00"), epoch_ms_to_day(F.lit(0)), epoch_seconds_year(F.lit("9" * 18))).first()
    assert tuple(row) == (None, dt.date(1970, 1, 1), None)


def test_long_feature_lines_stay_whole(spark):
    line = spark.range(1).select(F.concat_ws(" ", F.lit("1"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_048_600)), lambda i: F.concat(i, F.lit(":1"))), " ")).alias("line"))
    assert line.select(F.size(libsvm_entries("line"))).first()[0] == 1_048_600
