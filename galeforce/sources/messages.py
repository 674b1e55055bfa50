"""Decoding message envelopes whose ``body`` is a reading encoded as JSON text.

Every body key is read as *text* first: Spark's JSON reader hands a string
field the raw text of any JSON value, so numbers, numbers quoted as text and
``NaN`` all arrive as strings, and decimal numbers among them become doubles
(all other text and NaN become NULL).  The body is parsed as the only element of
an array, so text after the object, a second object or anything that is not an
object flags the row as corrupt instead of passing unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.functions.timefmt import parse_iso_utc
from galeforce.schemas import MEASURES

BODY_KEYS = ["turbine_id", "timestamp", *MEASURES]
_BODIES_AS_TEXT = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in BODY_KEYS]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _measure(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def decoded_body(body: Column) -> Column:
    """An array with one element: the body's keys as text, or NULL if it is not exactly one JSON object.

    Explode it.  A filter on decoded fields then stays above the parse instead of repeating it.
    """
    bodies = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _BODIES_AS_TEXT, _JSON_OPTIONS)
    return F.transform(F.array(bodies), lambda b: F.when(F.size(b) == 1, F.get(b, F.lit(0))))


def decode_messages(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings from message envelopes, one row per envelope.

    Output: partitionId, sequenceNumber, enqueuedTimeUtc, turbine_id, timestamp,
    the six measures and is_corrupt, followed by any ``keep`` envelope columns.
    """
    keep = keep or []
    j = F.col("_j")
    corrupt = j.isNull()
    parsed = envelopes.select(
        "partitionId", "sequenceNumber", "enqueuedTimeUtc", *keep, F.explode(decoded_body(F.col("body"))).alias("_j")
    )
    fields = [F.when(~corrupt, j["turbine_id"]).alias("turbine_id"),
              F.when(~corrupt, parse_iso_utc(j["timestamp"])).alias("timestamp")]
    fields += [F.when(~corrupt, _measure(j[m])).alias(m) for m in MEASURES]
    return parsed.select(
        "partitionId", "sequenceNumber", "enqueuedTimeUtc", *fields, corrupt.alias("is_corrupt"), *keep
    )
