import glob
import os
import unicodedata

import pytest
from tallyfit.sources import files


def test_report_bytes(spark, scratch):
    df = spark.createDataFrame([("p,q", 3), ('a"b', 2), (" x ", 1), ("", 0)], "k string, v int")
    from pyspark.sql import functions as F
    path = os.path.join(scratch, "report")
    files.write_csv_report(df, path, [F.col("v").desc()])
    part = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(part) == 1
    assert open(part[0], "rb").read() == b'k,v\r\n"p,q",3\r\n"a""b",2\r\n x ,1\r\n,0\r\n'
