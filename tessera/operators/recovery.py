"""Recover pins from messages that validation rejects for their notation alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.payload import is_json_object, judge_pins, parsed
from tessera.functions.python_literal import json_of_literal
from tessera.operators.topic import judged_messages
from tessera.schema import MESSAGE_ID, PIN_FIELDS


def recover_pins(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rejected ``messages`` into recovered records and the rest.

    A leading byte-order mark is dropped, and a Python dict literal is read like the JSON object of
    the same members; nothing in a payload is executed. The rules for a pin's fields then decide as for
    any record. Returns the message id with the eleven fields, and the message id with the text and the
    ``reason`` why it stays rejected. Copies of a message count once.
    """
    rejected = judged_messages(messages).filter(~F.col("accepted")).select(*MESSAGE_ID, "converted_value")
    marked = F.col("converted_value").startswith("\ufeff")
    plain = F.when(marked, F.expr("substr(converted_value, 2)")).otherwise(F.col("converted_value"))
    staged = parsed(rejected.withColumn("_plain", plain), "_plain")
    other = json_of_literal(F.when(~is_json_object(F.col("_v")), F.col("_plain")))
    # A payload that is neither stays as it is and is judged malformed again.
    staged = staged.withColumn("_json", F.coalesce(other, F.col("_plain"))).drop("_v", "_plain")
    judged = judge_pins(staged, "_json")
    recovered = judged.filter("accepted").select(*MESSAGE_ID, *PIN_FIELDS).distinct()
    reason = F.when(F.col("converted_value").isNull(), F.lit("payload is not UTF-8")).otherwise(F.col("reason"))
    rest = judged.filter("NOT accepted").select(*MESSAGE_ID, "converted_value", reason.alias("reason")).distinct()
    return recovered, rest
