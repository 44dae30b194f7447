"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles with their offsets in the window. A document span of
the same length matches if enough of those shingles appear at the same offsets. If a match requires k of n
shingles, the span must contain at least one of any n - k + 1 of them. The join therefore uses only a prefix
of the n - k + 1 shingles that are rarest in the corpus (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006), so frequent phrases generate no candidates. Candidates that pass
the length and position filters are verified word by word, so hash collisions cannot cause false positives.

The benchmark side is broadcast if its measured size is small enough, and shuffled otherwise.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstitch.llm.expressions import lower_ascii
from adstitch.llm.joins import join_results, broadcast_if_small, row_key, salted_join
from adstitch.sources.outputs import materialize

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java
# matches listed characters with a lookup table, which is faster than testing ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_CANDIDATE_BYTES = 40


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching documents against benchmark text.

    A window is `window_words` consecutive words of a benchmark item. A shorter, non-empty item forms a single
    window, as does every item if `window_words` is None. A window matches when a document contains at least
    `containment_percent` of its `shingle_words`-word shingles at the same relative offsets, so 100 requires
    an exact match. Matching is case-insensitive for ASCII letters.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment_percent: int = 100

    def __post_init__(self):
        if not 0 < self.containment_percent <= 100:
            raise ValueError("containment_percent must be from 1 to 100")

    def needed(self, shingle_count: Column) -> Column:
        """Return the minimum number of a window's shingles that must match."""
        return F.ceil(shingle_count * self.containment_percent / 100)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Find all matches of `benchmark` (`item_id`, `text`) windows in `documents` (`doc_id`, `text`).

    The output columns are `doc_id`, `item_id`, `start` (zero-based word offset), `length` (in words) and
    `row` (the document's `row_key`). Null text on either side has no words and produces no matches.
    Duplicate rows on either side do not produce duplicate matches.
    """
    documents = documents.select(row_key("doc_id", "text").alias("row"), "text")
    windows = materialize(_build_windows(benchmark, settings))
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        settings.shingle_words
    ]
    shingles = _explode_shingles(
        documents.withColumn("words", _tokenize(lower_ascii(F.col("text")))), widths
    )
    prefixes = broadcast_if_small(
        materialize(_select_prefix_shingles(windows, shingles, widths, settings))
    )

    start = F.col("place") - F.col("offset")
    in_bounds = (F.col("length") <= F.col("n_words")) & start.between(
        0, F.col("n_words") - F.col("length")
    )
    prefix_matches = shingles.join(prefixes, "shingle").filter(in_bounds)
    candidate = F.struct(start.alias("start"), "length", "window_id")
    candidates = materialize(
        prefix_matches.groupBy("row").agg(F.collect_set(candidate).alias("candidates"))
    )
    return _verify_candidates(documents, candidates, windows, settings)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by any match), the matched `item_ids` and a `contaminated` flag.

    Null or empty text has no words and is never flagged, and an empty benchmark flags nothing. Items with a
    null ID count toward `n_hit` but are omitted from `item_ids`. All rows are preserved, including duplicates.
    Existing columns are preserved unless a new column has the same name.
    """
    spans = F.collect_set(F.struct("start", "length"))
    positions = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
    )
    stats = find_overlaps(documents, benchmark, settings).groupBy("row")
    stats = stats.agg(
        F.size(F.array_distinct(positions)).alias("n_hit"),
        F.collect_set("item_id").alias("item_ids"),
    )
    stats = broadcast_if_small(
        materialize(stats), F.length(F.col("item_ids").cast("string")) * 4
    )
    with_word_counts = documents.withColumn(
        "n_words", F.size(_tokenize(F.col("text"))).cast("long")
    )
    joined, result_col = join_results(
        with_word_counts, row_key("doc_id", "text"), stats
    )
    new_columns = {
        "n_hit": F.coalesce(F.col(result_col)["n_hit"], F.lit(0)).cast("long"),
        "item_ids": F.coalesce(F.sort_array(F.col(result_col)["item_ids"]), F.array()),
        "contaminated": F.col(result_col).isNotNull(),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns. Rows with null or empty text are kept."""
    contaminated = materialize(
        find_overlaps(documents, benchmark, settings).groupBy("row").count()
    )
    joined, result_col = join_results(
        documents, row_key("doc_id", "text"), broadcast_if_small(contaminated)
    )
    return joined.filter(F.col(result_col).isNull()).drop(result_col)


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_PATTERN), "")


def _build_windows(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return each item's distinct sliding windows, with `words`, `length`, `window_id` and shingle `width`."""
    items = benchmark.select(
        "item_id", _tokenize(lower_ascii(F.col("text"))).alias("item")
    ).filter(F.size("item") > 0)
    length = F.least(F.size("item"), F.lit(settings.window_words).cast("int"))
    window_starts = items.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("item") - length + 1))
    )
    windows = window_starts.select(
        "item_id", F.slice("item", "first", length).alias("words")
    ).distinct()
    width = F.least(F.size("words"), F.lit(settings.shingle_words))
    return windows.withColumns(
        {"length": F.size("words"), "window_id": F.xxhash64("words"), "width": width}
    )


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `words` into one hashed `shingle` per position (`place`) and `shingle_width` that fits there."""
    position = F.col("place")
    width = F.col("shingle_width")

    def hash_shingle(num_words: int) -> Column:
        return F.xxhash64(
            "word",
            *(F.get("words", position + offset) for offset in range(1, num_words)),
        )

    # With a non-outer explode, Spark would infer a filter that tokenizes every text a second time.
    exploded = df.withColumn("n_words", F.size("words")).select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    spans = exploded.withColumn("shingle_width", F.explode(F.lit(widths))).filter(
        position + width <= F.col("n_words")
    )
    shingle_hash = reduce(
        lambda acc, n: F.when(width == n, hash_shingle(n)).otherwise(acc),
        widths,
        F.lit(0),
    )
    return spans.withColumn("shingle", shingle_hash).drop("words", "word", "text")


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: list[int], settings: OverlapSettings
) -> DataFrame:
    """Return each window's rarest shingles with their `offset`, enough that any match must contain at least one."""
    shingles = _explode_shingles(windows.drop("item_id").distinct(), widths).filter(
        "shingle_width = width"
    )
    shingles = materialize(
        shingles.select(
            "window_id", "length", "width", "shingle", F.col("place").alias("offset")
        )
    )
    distinct_shingles = broadcast_if_small(
        materialize(shingles.select("shingle").distinct())
    )
    # Spark pushes a broadcast join below the aggregation. A shuffle join runs after it, which avoids key skew.
    frequencies = (
        corpus.groupBy("shingle")
        .count()
        .join(distinct_shingles, "shingle", "left_semi")
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = salted_join(shingles, frequencies, "shingle", "window_id", "left")
    ranked = ranked.withColumn("rank", F.row_number().over(by_frequency))
    n_shingles = F.col("length") - F.col("width") + 1
    in_prefix = F.col("rank") <= n_shingles - settings.needed(n_shingles) + 1
    return ranked.filter(in_prefix).select("shingle", "offset", "length", "window_id")


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    windows: DataFrame,
    settings: OverlapSettings,
) -> DataFrame:
    """Return the candidates whose document span meets the containment threshold for their window."""
    candidate_docs = documents.join(
        broadcast_if_small(candidates, F.size("candidates") * _CANDIDATE_BYTES), "row"
    )
    tokenized = candidate_docs.select(
        "row", "candidates", _tokenize(lower_ascii(F.col("text"))).alias("all")
    )
    tokenized = tokenized.select("row", "all", F.inline("candidates"))
    span_words = F.slice("all", F.col("start") + 1, F.col("length"))
    spans = tokenized.select("row", "start", "window_id", span_words.alias("stretch"))
    window_bytes = F.octet_length(F.array_join("words", "")) + 16 * F.col("length")
    pairs = spans.join(broadcast_if_small(windows, window_bytes), "window_id")

    def matches_at(position: Column) -> Column:
        return F.slice("stretch", position, F.col("width")) == F.slice(
            "words", position, F.col("width")
        )

    n_shingles = F.col("length") - F.col("width") + 1
    matches = pairs.filter(
        F.size(F.filter(F.sequence(F.lit(1), n_shingles), matches_at))
        >= settings.needed(n_shingles)
    )
    return matches.select(
        F.col("row.id").alias("doc_id"), "item_id", "start", "length", "row"
    ).distinct()
