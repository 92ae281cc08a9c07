"""The 32-bit string hash used by JVM hash partitioners, as a column expression.

``h = 31 * h + c`` over the UTF-16 code units ``c`` of the string, wrapped to a
signed 32-bit integer. Spark's own ``repartition`` uses Murmur3 instead, so this
is what reproduces the bucket a string key lands in under an RDD
``HashPartitioner``. It is evaluated JVM-side: the string is encoded as
UTF-16BE, cut into 4-hex-digit code units and folded with ``aggregate``; the
accumulator is kept in ``[0, 2^32)`` as a bigint so no step overflows under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def utf16_code_units(s: Column) -> Column:
    """Array of the UTF-16 code units of ``s`` as bigints (surrogate pairs give two)."""
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    return F.transform(
        F.regexp_extract_all(hexed, F.lit("([0-9A-F]{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("bigint"),
    )


def jvm_string_hash(s: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of ``s``; null stays null, '' gives 0."""
    unsigned = F.aggregate(
        utf16_code_units(s),
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(31) + c, F.lit(_TWO_32)),
    )
    return F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned).cast("int")


def hash_bucket(s: Column, n: int) -> Column:
    """Bucket in ``[0, n)`` a partitioner with ``n`` parts gives the key; null goes to 0."""
    return F.coalesce(F.pmod(jvm_string_hash(s), F.lit(n)), F.lit(0)).cast("int")
