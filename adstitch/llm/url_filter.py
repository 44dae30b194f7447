"""Allow or block URLs using a curated list and mined association rules, without Python UDFs.

A curated entry is a host and a path prefix. URLs that match no entry fall back to association rules:
FP-growth finds frequent token sets among labelled URLs, and those that predict a verdict with enough
confidence become rules (Li et al., "CMAR: Accurate and Efficient Classification Based on Multiple
Class-Association Rules", 2001). Each rule is indexed by its rarest token, so a URL is only checked
against rules it could satisfy.

The conditional pattern bases are stored as table rows, and all patterns of one length are extended together.
This allows pruning a pattern as soon as it can only produce redundant rules. `pyspark.ml.fpm` cannot do
that: it would enumerate all 2^n combinations of the n tokens shared by a site's URLs.

Rows are grouped by row key, never by host, so even a site with a third of all pages is not a hot key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.llm.expressions import let, lower_ascii, matches
from adstitch.llm.joins import join_results, broadcast_if_small, row_key
from adstitch.operators.keyed import union_all
from adstitch.sources.outputs import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, verdict string, support long, confidence double, index_token string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Alphanumeric tokens, excluding purely numeric ones: serial numbers do not generalize to other URLs.
_WORD_PATTERN = r"(?<![\p{L}\d])\d*+\p{L}[\p{L}\d]*+"
# The maximum for a valid host name. Bounds the number of suffix lookups for a bogus host.
_MAX_HOST_LABELS = 127


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must be supported by at least a `min_support` fraction of the labelled URLs and at least
    `min_urls` of them, and must reach `min_confidence`. Mining and matching both use all tokens of a URL.
    """

    min_support: float = 0.002
    min_urls: int = 3
    min_confidence: float = 0.9


def extract_host(url: Column) -> Column:
    """Return the text after the first `://` up to `/`, `?`, `#` or the end, ASCII-lowercased; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?`, `#` or the end; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed with their URL part, e.g. `host:shop` or `query:ref`."""

    def tokenize_part(part: str, group: int) -> Column:
        return F.transform(
            matches(F.lower(_extract_url_part(url, group)), _WORD_PATTERN),
            lambda word: F.concat(F.lit(f"{part}:"), word),
        )

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_url_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules (`RULE_SCHEMA`) from all rows of `labelled_urls` (`url`, `verdict`).

    A rule is dropped if one with a subset of its tokens has at least the same confidence. The input is
    deduplicated, and rows with a null URL or a verdict other than allow or block are ignored. The result
    is empty if there are too few rows.
    """
    examples = labelled_urls.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialize(examples.select("url", "verdict").distinct())
    total = examples.count()
    min_support_count = max(settings.min_support * total, settings.min_urls)
    if min_support_count > total:
        return labelled_urls.sparkSession.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{RULE_SCHEMA}>>"))
        )

    tokens = examples.select(
        "url", "verdict", F.explode(tokenize_url(F.col("url"))).alias("token")
    )
    singleton_patterns = _find_frequent_patterns(
        tokens.select(
            F.array("token").alias("tokens"), "verdict", F.lit(1).alias("urls")
        ),
        min_support_count,
    )
    levels = [
        materialize(singleton_patterns.withColumn("general_confidence", F.lit(0.0)))
    ]
    bases = _build_transactions(tokens, levels[0])
    while not _filter_extendable_patterns(levels[-1]).isEmpty():
        bases = materialize(
            _build_conditional_bases(
                bases if len(levels) == 1 else _prune_pattern_bases(bases, levels[-1])
            )
        )
        candidates = bases.withColumn("token", F.explode("path"))
        candidates = candidates.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        )
        levels.append(
            materialize(
                _drop_redundant_patterns(
                    _find_frequent_patterns(candidates, min_support_count), levels[-1]
                )
            )
        )
    return materialize(_select_rules(union_all(levels), settings))


def _find_frequent_patterns(
    occurrences: DataFrame, min_support_count: float
) -> DataFrame:
    """Return patterns (`tokens`, `verdict`) that reach `min_support_count`. `errors` counts URLs with the opposite verdict."""
    counts = occurrences.groupBy("tokens").agg(
        *(
            F.sum(
                F.when(F.col("verdict") == verdict, F.col("urls")).otherwise(0)
            ).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    verdict_stats = [
        F.struct(
            F.lit(verdict).alias("verdict"),
            F.col(verdict).alias("support"),
            F.col(opposite).alias("errors"),
        )
        for verdict, opposite in ((ALLOW, BLOCK), (BLOCK, ALLOW))
    ]
    patterns = counts.select("tokens", F.inline(F.array(*verdict_stats))).filter(
        F.col("support") >= min_support_count
    )
    return patterns.withColumn(
        "confidence", F.col("support") / (F.col("support") + F.col("errors"))
    )


def _filter_extendable_patterns(patterns: DataFrame) -> DataFrame:
    """Keep patterns whose confidence could improve with another token."""
    return patterns.filter(F.col("errors") > 0)


def _build_transactions(tokens: DataFrame, singleton_patterns: DataFrame) -> DataFrame:
    """Build the base of the empty pattern: each URL's extendable tokens as a `path`, rarest first."""
    extendable_tokens = (
        _filter_extendable_patterns(singleton_patterns)
        .selectExpr("tokens[0] AS token", "support + errors AS urls")
        .distinct()
    )
    path = F.sort_array(F.collect_list(F.struct("urls", "token")))["token"].alias(
        "path"
    )
    transactions = (
        tokens.join(broadcast_if_small(extendable_tokens, F.length("token")), "token")
        .groupBy("url", "verdict")
        .agg(path)
    )
    return transactions.select(
        F.array().cast("array<string>").alias("tokens"),
        "path",
        "verdict",
        F.lit(1).alias("urls"),
    )


def _prune_pattern_bases(bases: DataFrame, patterns: DataFrame) -> DataFrame:
    """Prune each base's path to the tokens that produced an extendable pattern."""
    prefix = F.slice("tokens", 1, F.size("tokens") - 1)
    last_token = F.element_at("tokens", -1)
    extensions = _filter_extendable_patterns(patterns).select(
        prefix.alias("tokens"), last_token.alias("token")
    )
    extensions = extensions.groupBy("tokens").agg(F.collect_set("token").alias("kept"))
    extensions = broadcast_if_small(
        extensions, _estimate_token_bytes(F.concat("tokens", "kept"))
    )
    return bases.join(extensions, "tokens").withColumn(
        "path", F.filter("path", lambda token: F.array_contains("kept", token))
    )


def _build_conditional_bases(bases: DataFrame) -> DataFrame:
    """Build conditional bases for patterns one token longer. Identical paths are merged and counted in `urls`."""

    def merge_paths(paths: DataFrame) -> DataFrame:
        return (
            paths.filter(F.size("path") > 0)
            .groupBy("tokens", "path", "verdict")
            .agg(F.sum("urls").alias("urls"))
        )

    extensions = merge_paths(bases).select(
        "*", F.posexplode("path").alias("place", "token")
    )
    remaining_path = F.slice("path", F.col("place") + 2, F.size("path"))
    return merge_paths(
        extensions.withColumns(
            {"tokens": F.array_append("tokens", F.col("token")), "path": remaining_path}
        )
    )


def _drop_redundant_patterns(
    patterns: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep patterns in which every token reduces the error count, and add the best confidence of their subsets.

    A token that removes no errors can only lower support, in this pattern and all its extensions. Each of
    them has at least the same confidence without the token, so none can become a rule.
    """
    general_patterns = previous_level.select(
        F.col("tokens").alias("subset"),
        "verdict",
        F.col("errors").alias("general_errors"),
        F.greatest("confidence", "general_confidence").alias("best"),
    )
    subsets = patterns.withColumn(
        "subset",
        F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))),
    )
    improvements = (
        subsets.join(general_patterns, ["subset", "verdict"])
        .filter("errors < general_errors")
        .groupBy(*patterns.columns)
    )
    pattern_stats = improvements.agg(
        F.count("*").alias("needed"), F.max("best").alias("general_confidence")
    )
    return pattern_stats.filter(F.col("needed") == F.size("tokens")).drop("needed")


def _select_rules(patterns: DataFrame, settings: MiningSettings) -> DataFrame:
    """Select patterns that reach `min_confidence` and have higher confidence than their subsets.

    A pattern's first token is its rarest and becomes the `index_token`.
    """
    rules = patterns.filter(F.col("confidence") >= settings.min_confidence).filter(
        "confidence > general_confidence"
    )
    index_token = F.col("tokens")[0].alias("index_token")
    return rules.select(
        F.sort_array("tokens").alias("tokens"),
        "verdict",
        "support",
        "confidence",
        index_token,
    )


def _estimate_token_bytes(tokens: Column) -> Column:
    return F.octet_length(F.array_join(tokens, "")) + 16 * F.size(tokens)


def match_curated_rules(pages: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return the `row` key, `url`, `rule` and `verdict` of pages that match an entry in `curated_rules`.

    An entry (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the
    URL's path. `rule` is the entry's host and path concatenated. The longest match takes precedence, with
    ties resolved to block. Entries containing a null are ignored.
    """

    def build_host_suffixes(labels: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_HOST_LABELS)))
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(labels, -length, length), ".")
        )

    entries = curated_rules.select(
        lower_ascii(F.col("host")).alias("suffix"), "path", "verdict"
    ).dropna()
    entries = broadcast_if_small(entries, F.octet_length(F.concat("suffix", "path")))
    hosts = _select_keyed_urls(pages).withColumn(
        "suffix",
        F.explode(let(F.split(extract_host(F.col("url")), r"\."), build_host_suffixes)),
    )
    matched = hosts.join(entries, "suffix").filter(
        F.startswith(extract_path(F.col("url")), "path")
    )
    rule = F.concat("suffix", "path")
    best = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == BLOCK, rule.alias("rule"), "verdict"
        )
    ).alias("best")
    return (
        matched.groupBy("row", "url")
        .agg(best)
        .select("row", "url", "best.rule", "best.verdict")
    )


def _match_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the best rule for each matching page, ranked by confidence, then support, then block over allow."""
    rule_index = broadcast_if_small(mined_rules, _estimate_token_bytes(F.col("tokens")))
    tokens = _select_keyed_urls(pages).select(
        "row", tokenize_url(F.col("url")).alias("own")
    )
    candidates = tokens.withColumn("index_token", F.explode_outer("own")).join(
        rule_index, "index_token"
    )
    matched = candidates.filter(F.size(F.array_except("tokens", "own")) == 0)
    best = F.max(
        F.struct(
            "confidence", "support", F.col("verdict") == BLOCK, "tokens", "verdict"
        )
    ).alias("best")
    return (
        matched.groupBy("row")
        .agg(best)
        .select("row", "best.tokens", "best.confidence", "best.verdict")
    )


def _select_keyed_urls(pages: DataFrame) -> DataFrame:
    return pages.select(row_key("page_id", "url").alias("row"), "url")


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, the matching curated `rule`, the `verdict`, the best `mined_rule` and its `confidence`.

    Curated rules take precedence over mined rules, and the default verdict is allow. A `url` that is null
    or has no `://` gets an empty host and path and is allowed. All rows are preserved, including duplicates
    and rows without a `page_id`. Existing columns are preserved unless a new column has the same name.
    """
    row_id = row_key("page_id", "url")
    joined, curated_column = join_results(
        pages, row_id, match_curated_rules(pages, curated_rules).drop("url")
    )
    joined, mined_column = join_results(
        joined, row_id, _match_mined_rules(pages, mined_rules)
    )
    columns = {
        "host": extract_host(F.col("url")),
        "path": extract_path(F.col("url")),
        "rule": F.col(curated_column)["rule"],
        "verdict": F.coalesce(
            F.col(curated_column)["verdict"],
            F.col(mined_column)["verdict"],
            F.lit(ALLOW),
        ),
        "mined_rule": F.array_join(F.col(mined_column)["tokens"], " "),
        "confidence": F.col(mined_column)["confidence"],
    }
    return joined.withColumns(columns).drop(curated_column, mined_column)
