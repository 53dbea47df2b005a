"""Exactness of the record judge, line ends, operation names and late files."""

import os
import time

import pytest

from tessera.functions.payload import judge_pins, pin_texts
from tessera.operators.keyed import normalized_ops
from tessera.sources import read_table_stream

# Made-up pin records for the test.
REST = ('"category":"c","index":"12","unique_id":"u","description":"d","follower_count":"1","tag_list":"t",'
        '"is_image_or_video":"i","image_src":"s","downloaded":1,"save_location":"l"')


@pytest.mark.parametrize("text, accepted, title", [
    ('{"title":"x",%s}', True, "x"),
    (' {"title":"x",%s}\n', True, "x"),
    ('{"title":"x",%s} xyz', False, None),
    ('{"title":"x",%s}{}', False, None),
    ('{"title":"x",%s}}', False, None),
    ('{"title":"x",%s},{}', False, None),
    ('{"title":1.50,%s}', True, "1.50"),
    ('{"title":1.0,%s}', True, "1.0"),
    ('{"title":1e3,%s}', True, "1e3"),
    ('{"title":1E400,%s}', True, "1E400"),
])
def test_judge_takes_one_whole_object_and_numbers_as_written(spark, text, accepted, title):
    df = spark.createDataFrame([(text % REST,)], "t string")
    row = judge_pins(df, "t").first()
    assert (row.accepted, row.title) == (accepted, title)
    assert pin_texts(df, "t").first().title == title


def test_digits_before_a_line_break_are_no_integer(spark):
    df = spark.createDataFrame([('{"title":"x",%s}' % REST.replace('"12"', '"12\\n"'),)], "t string")
    assert judge_pins(df, "t").first().reason == "type: index"


def test_any_white_space_around_an_operation_is_trimmed(spark):
    df = spark.createDataFrame([(1, " Put\t"), (2, "delete\n"), (3, "de lete")], "mutation_id int, op string").selectExpr(
        "*", "cast(null as timestamp) issued_at", "1L version")
    assert {r.op for r in normalized_ops(df).collect()} == {"put", "delete"}


def test_file_streams_take_files_of_any_age(spark, scratch):
    folder = os.path.join(scratch, "in")
    for i, days in enumerate((0, 30)):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(folder)
        new = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getctime)
        stamp = time.time() - days * 86400
        os.utime(new, (stamp, stamp))
        query = (read_table_stream(spark, folder, "id long").writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(scratch, "progress")).format("parquet")
                 .option("path", os.path.join(scratch, "out")).start())
        query.awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(os.path.join(scratch, "out")).collect()) == [0, 1]
