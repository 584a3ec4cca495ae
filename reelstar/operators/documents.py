"""Parse a JSON string column exactly once, accepting only complete, well-formed objects."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
)

# The envelope keys are random, so input text cannot close the envelope early and spoof it.
_CONTENT = secrets.token_hex(12)
_CLOSED = secrets.token_hex(12)


def with_json_object(
    df: DataFrame, output_col: str, json_text: Column, schema: str
) -> DataFrame:
    """Parse ``json_text`` into ``output_col`` using the struct or map ``schema``; null if it is not a JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an envelope object, which parses to exactly its two expected keys only if
    the text does not break out of it.

    If an object has duplicate keys, the last value wins. Spark exposes this only as a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = try_parse_json(
        concat(lit(f'{{"{_CONTENT}":['), json_text, lit(f'],"{_CLOSED}":[]}}'))
    )
    envelope = try_variant_get(parsed, "$", f"map<string,array<{schema}>>")
    is_valid = f"size(envelope) = 2 AND size(envelope['{_CLOSED}']) = 0 AND size(envelope['{_CONTENT}']) = 1"
    content_sql = f"CASE WHEN {is_valid} THEN envelope['{_CONTENT}'][0] END"
    # The generator blocks predicate pushdown, so the parse expression is not duplicated into filters.
    # The parse itself stays outside the generator, where Spark's size estimate accounts for it.
    return (
        df.withColumn("envelope", array(envelope))
        .withColumn("envelope", explode_outer("envelope"))
        .withColumn(output_col, expr(content_sql))
        .drop("envelope")
    )
