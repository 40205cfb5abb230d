"""Classify URLs with blocklists and allowlists, falling back to association rules mined from labelled URLs.

Only built-in functions and Spark's frequent pattern miners are used, so no Python runs on executors.

Each page yields one output row, however long or frequent its URL, and empty input gives no rules and no verdicts.
Input columns with the same name as an output column are overwritten, and all others pass through.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.llm.frames import unique_column_name, sanitize_text
from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords for gambling, pornography, pharmacy spam and advertising: weak labels in place of reviewed ones.
SPAM_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Capture groups: host, path, and query string with fragment.
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# FP-growth enumerates every subset of a frequent basket, which is tractable up to this many tokens.
_BASKET_TOKENS = 10
# Guards against floating-point error rounding a support fraction up to the next whole row count.
_ROUND_DOWN = 1 - 1e-12


@dataclass(frozen=True)
class ListRule:
    """An allow or block rule for a lower-case host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased.

    The result is empty if the URL is null or has no ``://``.
    """
    return F.translate(
        F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Tokenize a URL into distinct lower-cased words prefixed by URL component, e.g. ``host:casino`` or ``path:de``."""

    def tokenize(component: str, group: int) -> Column:
        words = _words(F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group))
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def has_spam_word(host: ColumnOrName) -> Column:
    return F.arrays_overlap(_words(column(host)), F.lit(list(SPAM_WORDS)))


def with_list_verdicts(
    pages: DataFrame, rules: Sequence[ListRule], url: ColumnOrName = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if no rule matches).

    Ties in length are broken in favour of block rules, and then by input order.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumns({"rule": best_match.rule, "verdict": best_match.verdict})


def mine_rules(
    labelled: DataFrame,
    is_blocked: ColumnOrName,
    url: ColumnOrName = "url",
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules of up to ``max_tokens`` URL ``tokens`` that predict ``is_blocked``, ignoring null labels.

    A rule's ``support`` is the fraction of labelled URLs that contain its tokens and are blocked; there must be at
    least ``min_count`` of them. Its ``confidence`` is the fraction of URLs containing its tokens that are blocked. A
    rule whose tokens are a superset of another rule's is pruned. ``key`` is the rule's rarest token and its join key.

    The result is exact for URLs of any length. An infrequent token cannot appear in any rule, and a token that is a
    rule by itself cannot appear in a longer one, so only frequent tokens below ``min_confidence`` are combined.
    """
    urls = labelled.select(
        url_tokens(url).alias("own"), column(is_blocked).alias("is_blocked")
    )
    urls = materialize(
        urls.dropna(subset="is_blocked").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "urls",
    )
    total = urls.count()
    min_blocked = max(math.ceil(min_support * total * _ROUND_DOWN), min_count, 1)
    count_exprs = F.count("*").alias("urls"), F.count_if("is_blocked").alias("blocked")
    is_frequent = F.col("blocked") >= min_blocked
    confidence = F.col("blocked") / F.col("urls")

    exploded = urls.select("row", "is_blocked", F.explode("own").alias("key"))
    frequent_tokens = materialize(
        exploded.groupBy("key").agg(*count_exprs).filter(is_frequent), "url-tokens"
    )
    low_confidence = exploded.join(
        frequent_tokens.filter(confidence < min_confidence), "key", "left_semi"
    )
    baskets = low_confidence.groupBy("row", "is_blocked").agg(
        F.sort_array(F.collect_list("key")).alias("own")
    )
    baskets = materialize(baskets.drop("row"), "baskets")

    candidates = _mine_candidate_itemsets(
        baskets.filter("is_blocked"), min_blocked, max_tokens
    )
    keyed = candidates.withColumn("key", F.explode("tokens")).join(
        frequent_tokens, "key"
    )
    index = materialize(
        keyed.groupBy("tokens").agg(F.min(F.struct("urls", "key")).key.alias("key")),
        "combinations",
    )
    confident_rules = (
        _join_matching_itemsets(baskets.groupBy("own").agg(*count_exprs), index)
        .groupBy("tokens", "key")
        .agg(F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked"))
        .unionByName(frequent_tokens.withColumn("tokens", F.array("key")))
        .filter(is_frequent & (confidence >= min_confidence))
        .select(
            "tokens",
            (F.col("blocked") / total).alias("support"),
            confidence.alias("confidence"),
            "key",
        )
    )
    return materialize(
        _prune_redundant_rules(materialize(confident_rules, "confident-rules")),
        "url-rules",
    )


def classify_urls(
    pages: DataFrame,
    list_rules: Sequence[ListRule],
    mined_rules: DataFrame,
    url: ColumnOrName = "url",
) -> DataFrame:
    """Add the columns of ``with_list_verdicts``, and ``mined_rule`` with its ``confidence``.

    List rules take precedence. Any other URL is blocked if it contains all tokens of a mined rule, and the most
    confident match is reported (on a tie, the lexicographically last). The remaining URLs, including null and malformed
    ones, are allowed.

    Each token is joined only to the rules indexed under it, and URLs are deduplicated before the lookup.
    """
    url_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "match")
    with_verdicts = with_list_verdicts(
        pages.withColumn(url_col, sanitize_text(url)), list_rules, url_col
    )
    unmatched_urls = (
        with_verdicts.filter(F.col("rule").isNull())
        .select(F.col(url_col).alias("url"))
        .distinct()
    )
    rule_matches = _join_matching_itemsets(
        unmatched_urls.withColumn("own", url_tokens("url")), mined_rules
    )
    best_rule = F.max(
        F.struct("confidence", F.array_join("tokens", " ").alias("rule"))
    ).alias("best")
    matches = aggregate_by_keys(rule_matches, ["url"], best_rule).select(
        F.struct("url", "best.*").alias(match_col)
    )
    best_match = F.col(match_col)
    verdict = F.coalesce("verdict", F.when(best_match.isNull(), ALLOW).otherwise(BLOCK))
    return (
        with_verdicts.join(matches, F.col(url_col) == best_match.url, "left")
        .withColumns(
            {
                "verdict": verdict,
                "mined_rule": best_match.rule,
                "confidence": best_match.confidence,
            }
        )
        .drop(url_col, match_col)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return itemsets of 2 to ``max_tokens`` sorted ``tokens``, a superset of those in at least ``min_count`` baskets.

    Baskets too wide for FP-growth are mined with PrefixSpan, which supports a maximum pattern length. A frequent
    itemset with less than half of ``min_count`` in the wide baskets must have the remainder in the narrow ones, so at
    least one of the two miners finds it.
    """
    is_wide = F.size("own") > _BASKET_TOKENS
    n_narrow, n_wide = baskets.agg(F.count_if(~is_wide), F.count_if(is_wide)).first()
    min_wide_count = (min_count + 1) // 2
    min_narrow_count = min_count - min(n_wide, min_wide_count - 1)
    fp_growth = FPGrowth(
        itemsCol="own",
        minSupport=min_narrow_count / max(n_narrow, min_narrow_count) * _ROUND_DOWN,
    )
    itemsets = fp_growth.fit(baskets.filter(~is_wide)).freqItemsets.select("items")
    if n_wide >= min_wide_count:
        prefix_span = PrefixSpan(
            minSupport=min_wide_count / n_wide * _ROUND_DOWN,
            maxPatternLength=max_tokens,
        )
        sequences = baskets.filter(is_wide).select(F.array("own").alias("sequence"))
        itemsets = itemsets.union(
            prefix_span.findFrequentSequentialPatterns(sequences).select(
                F.flatten("sequence")
            )
        )
    return itemsets.filter(F.size("items").between(2, max_tokens)).select(
        F.sort_array("items").alias("tokens")
    )


def _join_matching_itemsets(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row, via ``key``, to every ``index`` entry whose ``tokens`` are a subset of the row's ``own`` array."""
    candidates = df.withColumn("key", F.explode_outer("own")).join(index, "key")
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("own", token))
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a proper subset of its tokens is also a rule."""
    bitmasks = F.sequence(F.lit(0), F.pow(F.lit(2), F.size("tokens")).cast("int") - 2)
    subsets = F.transform(
        bitmasks,
        lambda bitmask: F.filter("tokens", lambda _, pos: F.bit_get(bitmask, pos) == 1),
    )
    general_rules = rules.select(F.col("tokens").alias("subset"))
    redundant = rules.select("tokens", F.explode(subsets).alias("subset")).join(
        general_rules, "subset", "left_semi"
    )
    return rules.join(redundant, "tokens", "left_anti")
