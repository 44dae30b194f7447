"""A Bloom filter of request ids, stored as a table so it can scale beyond a single machine.

Each id sets a few bits in a single 64-bit word. The filter is built with a `bit_or` aggregate and
probed with a join on the word index. It uses about three bytes per id and has a false positive rate
of about 0.5%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY

_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def _word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64(JOIN_KEY), F.lit(num_words)).alias("word")


def _bit_mask() -> Column:
    """Return an id's bit mask. Each bit position is a six-bit slice of a second hash."""
    bit_positions = [
        f"int(shiftright(xxhash64({JOIN_KEY}, 1), {6 * bit}) & 63)"
        for bit in range(_BITS_PER_ID)
    ]
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def build_filter(ids: DataFrame) -> DataFrame:
    """Build the filter as rows of `word` (index), `bits` and `words` (total word count)."""
    num_words = (
        ids.agg(F.approx_count_distinct(JOIN_KEY)).first()[0] // _IDS_PER_WORD + 1
    )
    bits = ids.groupBy(_word_index(num_words)).agg(F.bit_or(_bit_mask()).alias("bits"))
    return bits.withColumn(
        "words", F.lit(num_words).cast("bigint")
    ).sortWithinPartitions("word")


def probe_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_known` to rows with distinct request ids. It is false only for ids not in the filter."""
    first_row = bloom_filter.select("words").first()
    probed = ids.select(
        "*", _word_index(first_row.words if first_row else 1), _bit_mask().alias("mask")
    ).join(bloom_filter, "word", "left")
    return probed.select(*ids.columns, F.expr("(bits & mask) <=> mask AS maybe_known"))
