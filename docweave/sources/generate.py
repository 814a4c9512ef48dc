"""A distributed generator of insurance customer documents.

Documents follow the shape and value ranges of the customer collection:
region 0 to 1999, a ten-digit cell number, a birth date from 1930 to 2016,
an address with a house number from 1 to 9999, and 3 to 6 auto policies with
30-character policy numbers and models, a renewal date in 2017, a model year
from 1980 to 2017 and a value from 500 to 500000.

Every value is a pure function of the document number and the seed (an
``xxhash64`` of both and the field), so documents are built in parallel on
the executors, are the same on every run, and any subset can be regenerated.
Output is Extended JSON text in a ``doc`` column, ready for the decoder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value ranges of the generated documents.
REGION = (0, 1999)
CELL = (1111111111, 9999999999)
BIRTH = (dt.date(1930, 1, 1), dt.date(2016, 12, 31))
HOUSE_NUMBER = (1, 9999)
POLICIES = (3, 6)
RENEWAL = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
MODEL_YEAR = (1980, 2017)
VALUE = (500, 500000)
CODE_LENGTH = 30

_ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Syllables combined into invented names, streets and cities.
_SYLLABLES = ["ka", "lo", "mi", "ren", "sa", "tor", "vel", "an", "bri", "cor", "dun", "el", "fen", "gal"]
_GENDERS = ["Female", "Male", "Nonbinary"]
_STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Drive"]
_STATES = ["AL", "AK", "AZ", "CA", "CO", "FL", "GA", "NY", "OH", "TX", "WA", "WI"]
_EPOCH = dt.date(1970, 1, 1)
_DAY_MS = 86_400_000


def _draw(key: list[Column], field: str, low: int, high: int) -> Column:
    """A value in ``low..high`` (inclusive) drawn from the hash of ``key`` and ``field``."""
    span = high - low + 1
    return F.lit(low) + F.pmod(F.xxhash64(*key, F.lit(field)), F.lit(span))


def _pick(key: list[Column], field: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (_draw(key, field, 1, len(words))).cast("int"))


def _word(key: list[Column], field: str, syllables: int = 3) -> Column:
    parts = [_pick(key, f"{field}{i}", _SYLLABLES) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def _code(key: list[Column], field: str) -> Column:
    """``CODE_LENGTH`` alphanumeric characters."""
    positions = F.sequence(F.lit(1), F.lit(CODE_LENGTH))
    chars = F.transform(
        positions,
        lambda i: F.substring(F.lit(_ALPHANUMERIC), (_draw([*key, i], field, 1, len(_ALPHANUMERIC))).cast("int"), 1),
    )
    return F.array_join(chars, "")


def _date_ms(key: list[Column], field: str, bounds: tuple[dt.date, dt.date]) -> Column:
    """Midnight of a day within ``bounds`` as milliseconds since 1970 UTC."""
    low, high = ((d - _EPOCH).days for d in bounds)
    return _draw(key, field, low, high) * F.lit(_DAY_MS)


def customers(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` customer documents as Extended JSON text in column ``doc``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    key = [F.col("id"), F.lit(seed)]
    first, last = _word(key, "first", 2), _word(key, "last", 3)
    policy_count = _draw(key, "policies", *POLICIES).cast("int")

    def policy(k: Column) -> Column:
        element = [*key, k]
        return F.struct(
            F.lit("auto").alias("policyType"),
            _code(element, "policyNum").alias("policyNum"),
            F.struct(F.struct(_date_ms(element, "renewal", RENEWAL).cast("string").alias("$numberLong")).alias("$date")).alias(
                "nextRenewalDt"
            ),
            _code(element, "model").alias("model"),
            _draw(element, "year", *MODEL_YEAR).alias("year"),
            _draw(element, "value", *VALUE).alias("value"),
        )

    document = F.struct(
        F.struct(F.lower(F.concat(F.lit("5de0"), F.lpad(F.hex(F.lit(seed % 65536)), 4, "0"), F.lpad(F.hex("id"), 16, "0")))
                 .alias("$oid")).alias("_id"),
        _draw(key, "region", *REGION).alias("region"),
        first.alias("firstname"),
        last.alias("lastname"),
        F.struct(_draw(key, "cell", *CELL).cast("string").alias("$numberLong")).alias("cell"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@example.test"))).alias("email"),
        F.struct(F.struct(_date_ms(key, "birth", BIRTH).cast("string").alias("$numberLong")).alias("$date")).alias("yob"),
        _pick(key, "gender", _GENDERS).alias("gender"),
        F.struct(
            _draw(key, "house", *HOUSE_NUMBER).alias("number"),
            F.concat(_word(key, "street", 2), F.lit(" "), _pick(key, "street_kind", _STREET_KINDS)).alias("street"),
            _word(key, "city", 3).alias("city"),
            _pick(key, "state", _STATES).alias("state"),
            F.lpad(_draw(key, "zip", 0, 99999).cast("string"), 5, "0").alias("zip"),
        ).alias("address"),
        F.transform(F.sequence(F.lit(1), policy_count), policy).alias("policies"),
    )
    return ids.select(F.to_json(document).alias("doc"))
