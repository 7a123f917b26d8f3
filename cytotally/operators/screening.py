"""Bloom filtering to drop rows with no matching join key before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cytotally.functions.expressions import alias_exprs

_KEYS_PER_WORD, _MOST_WORDS = 4, 2**21


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``lookup``, including null. False positives remain, so an exact join must follow.

    Each lookup key sets three bits in one word of a Bloom filter. The filter's size is bounded, so it can always
    be broadcast; a very large lookup table only raises the false positive rate. The subsequent join should be an
    inner join, since Spark would push a semi join below the filter.
    """
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    hash_cols = alias_exprs(
        _word=f"pmod(shiftright(xxhash64({key}), 18), {num_words})", _bits=bitmask
    )
    bloom = (
        lookup.select(*hash_cols)
        .groupBy("_word")
        .agg(*alias_exprs(_set="bit_or(_bits)"))
    )
    return (
        df.select("*", *hash_cols)
        .join(broadcast(bloom), "_word")
        .filter("_bits & _set = _bits")
        .select(df.columns)
    )
