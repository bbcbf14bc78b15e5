import pytest
from pyspark.sql import functions as F

from plume.functions.json import json_reject_reason
from plume.operators.likes import validate_like_lines

# Made-up texts: one valid object, with what may stand around it.
CASES = {
    '{"likes":[{"blog":"a"}]}': None,
    '\n\t{"likes":[{"blog":"a"}]}\r\n': None,
    '{"likes":[{"blog":"a"}]}] junk {': "syntax",
    '{"likes":[{"blog":"a"}]}]': "syntax",
    '{"likes":[{"blog":"a"}]}}': "syntax",
    '{"likes":[{"blog":"a"}]} trailing': "syntax",
    '{"likes":[],"likes":[]}] {': "syntax",
    '{"likes":[],"likes":[]}': "duplicate_key",
    '[{"likes":[]}]': "not_object",
}


@pytest.mark.parametrize("check", ["document", "likes"])
def test_only_one_whole_object_is_accepted(spark, check):
    rows = spark.createDataFrame([(text,) for text in CASES], "doc string")
    if check == "likes":
        found = validate_like_lines(rows).select("doc", "reason")
    else:
        found = rows.select("doc", json_reject_reason(F.col("doc")).alias("reason"))
    assert dict(map(tuple, found.collect())) == CASES
