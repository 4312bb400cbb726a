"""Allow or block web pages by URL, using rules where one matches and a classifier otherwise.

Names (runs of letters) such as ``bestcasinobonus`` are segmented into words by Viterbi search under
a unigram model, and multinomial naive Bayes scores the words of the host and path. Frequent words
are shipped to every task and rare words are joined to the names, so classification shuffles URLs
only if the lexicon has a table of rare words.

The model is trained on a table of labelled URLs. Without one, labels are derived from the rules and
page content, so the model can learn words missing from the blocklist and classify unfetched pages.
"""

from __future__ import annotations

import math
import re
from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import (
    sample_distinct,
    hash_sample_predicate,
    lower_ascii,
    coalesce_empty,
    apply_text_udf,
    read_table,
)
from coilcast.llm.lanes import SaltingPlan

ALLOW, BLOCK = "allow", "block"

# Each rule is a host followed by a path prefix.
DEFAULT_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# Words that mark a page as adult, gambling, drug-selling, advertising or abusive.
BLOCKLIST_WORDS = (
    *("adult", "escort", "porn", "sex", "xxx"),
    *("bet", "bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "popups"),
    *("malware", "phishing", "scam", "spam", "warez"),
)

# Maximum length of a DNS label (one dot-separated part of a hostname).
MAX_LABEL_CHARS = 63

_NAME_CACHE_SIZE = 100_000

# An out-of-vocabulary word costs as much as a word seen once, plus this cost per letter
# (the negative log-probability of a uniformly random letter).
_LETTER_COST = math.log(26)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first ``://`` to the next ``/``, ASCII-lowercased) and the path.

    Both stop at ``?`` or ``#``, and both are empty if the URL has no ``://``.
    """
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return lower_ascii(host), path


def _extract_letter_runs(address: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", address.lower())


def _candidate_substrings(longest: int, name: str) -> list[str]:
    """Return the distinct substrings of ``name`` that are short enough to be a known word."""
    lengths = range(1, min(longest, len(name)) + 1)
    return sorted({name[i : i + n] for n in lengths for i in range(len(name) - n + 1)})


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _strip_html_tags(html: Column) -> Column:
    return F.regexp_replace(html, "<[^<>]*+>", " ")


def _contains_any_word(text: Column, words: Collection[str]) -> Column:
    return F.exists(_extract_words(text), lambda word: word.isin(list(words)))


def _digest(text: Column) -> Column:
    """Hash a text into a short key. Copying it to each exploded row would take quadratic space."""
    return F.unhex(F.sha2(text, 256))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    return SaltingPlan.plan(df.groupBy(join_key).count(), join_key, "count").join(
        df, lookup_df, salt_col
    )


@dataclass(frozen=True)
class Lexicon:
    """A unigram language model for word segmentation.

    Attributes:
        costs: The negative log-probability of each word that is shipped to every task.
        rare_cost: The negative log-probability of a word seen once.
        longest: The length of the longest known word.
        others: ``word`` and ``count`` of the remaining known words, if any. Used only by
            ``with_segmented_words``; the methods that operate on strings look up only ``costs``.
    """

    costs: Mapping[str, float]
    rare_cost: float
    longest: int
    others: DataFrame | None = None

    def segment(self, name: str) -> list[str]:
        """Segment ``name`` into its most probable sequence of words.

        Out-of-vocabulary (OOV) words can be any length. Their per-letter cost is constant, so among
        start positions too far back for a known word, only the best so far needs to be considered.
        """
        best, best_oov = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(name) + 1):
            if (start := end - self.longest - 1) >= 0:
                best_oov = min(best_oov, (best[start][0] - _LETTER_COST * start, start))
            starts = range(max(0, end - self.longest), end)
            candidates = (
                (best[start][0] + self.cost(name[start:end]), start) for start in starts
            )
            best.append(
                min(
                    [
                        *candidates,
                        (
                            best_oov[0] + self.rare_cost + _LETTER_COST * end,
                            best_oov[1],
                        ),
                    ]
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        return self.costs.get(word, self.rare_cost + _LETTER_COST * len(word))

    def splitter(self) -> Callable[[str], list[str]]:
        """Return a function that splits an address into words, caching segmented names."""
        cached_segment = lru_cache(_NAME_CACHE_SIZE)(self.segment)
        return lambda address: [
            word
            for name in _extract_letter_runs(address)
            for word in (
                cached_segment if len(name) <= MAX_LABEL_CHARS else self.segment
            )(name)
        ]


def fit_lexicon(
    texts_df: DataFrame,
    extra_words: Collection[str] = (),
    max_words: int = 500_000,
    max_word_chars: int = MAX_LABEL_CHARS,
) -> Lexicon:
    """Fit a unigram model on ``text``, giving ``extra_words`` at least the mean word count.

    ``extra_words`` and words with a relative frequency of at least ``1 / max_words`` (so at most
    ``max_words`` of them) are shipped to every task. The rest stay in a DataFrame, so ``max_words``
    bounds memory without affecting results. Words longer than ``max_word_chars`` (by default, the
    DNS label limit) are ignored.
    """
    words_df = texts_df.select(
        F.explode(_extract_words(coalesce_empty("text"))).alias("word")
    )
    counts_df = materialize(
        words_df.filter(F.length("word") <= max_word_chars).groupBy("word").count()
    )
    stats_df = counts_df.agg(F.count("*"), F.sum("count"), F.max(F.length("word")))
    vocab_size, total, longest = (value or 0 for value in stats_df.first())
    should_collect = (F.col("count") >= total / max_words) | F.col("word").isin(
        list(extra_words)
    )
    counts = dict(counts_df.filter(should_collect).collect())
    mean_count = max(1.0, total / max(vocab_size, 1))
    boosted_counts = {
        word: max(counts.get(word, 0), mean_count) for word in extra_words
    }
    rare_cost = math.log(
        total + sum(n - counts.get(word, 0) for word, n in boosted_counts.items()) + 2
    )
    costs = {
        word: rare_cost - math.log(n) for word, n in (counts | boosted_counts).items()
    }
    rare_words_df = (
        counts_df.filter(~should_collect) if len(counts) < vocab_size else None
    )
    return Lexicon(
        costs, rare_cost, max([longest, *map(len, extra_words)]), rare_words_df
    )


def with_segmented_words(
    df: DataFrame, address: Column, lexicon: Lexicon, salt_col: str
) -> DataFrame:
    """Add a ``words`` column with the most probable segmentation of ``address`` (full lexicon).

    The join is salted on ``salt_col`` to avoid skew when many rows share the same names.
    """
    if lexicon.others is None:
        return df.withColumn(
            "words", apply_text_udf(address, lexicon.splitter, "ARRAY<STRING>")
        )
    names_df = df.withColumn(
        "names", apply_text_udf(address, lambda: _extract_letter_runs, "ARRAY<STRING>")
    )
    keyed_df = materialize(
        names_df.withColumn("digest", _digest(F.array_join("names", " ")))
    )
    distinct_df = keyed_df.select("digest", "names").distinct()
    exploded_df = materialize(
        distinct_df.select("digest", F.posexplode_outer("names").alias("at", "name"))
    )
    exploded_df = exploded_df.fillna("", ["name"])
    segmented_df = _segment_names(exploded_df.select("name").distinct(), lexicon)
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("at", "words")))["words"]
    )
    by_digest = _salted_join(exploded_df, segmented_df, "name", "digest").groupBy(
        "digest"
    )
    words_df = materialize(by_digest.agg(ordered_words.alias("words")))
    return _salted_join(keyed_df.drop("names"), words_df, "digest", salt_col).drop(
        "digest"
    )


def _segment_names(names_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Segment each ``name`` into ``words``, using ``costs`` plus its matches in ``others``."""
    costs = lexicon.costs
    rare_cost = lexicon.rare_cost
    longest = lexicon.longest

    def segment_record(record: str) -> list[str]:
        name, *word_counts = record.split(" ")
        local_costs = {
            word: rare_cost - math.log(int(n)) for word, n in batched(word_counts, 2)
        }
        return Lexicon(
            ChainMap(local_costs, costs) if local_costs else costs, rare_cost, longest
        ).segment(name)

    substrings = apply_text_udf(
        F.col("name"), lambda: partial(_candidate_substrings, longest), "ARRAY<STRING>"
    )
    keyed_df = names_df.withColumn("key", _digest(F.col("name")))
    substrings_df = materialize(
        keyed_df.select("key", F.explode(substrings).alias("word"))
    )
    matches_by_key = _salted_join(substrings_df, lexicon.others, "word", "key").groupBy(
        "key"
    )
    counts_df = matches_by_key.agg(
        F.collect_list(F.concat_ws(" ", "word", "count")).alias("found")
    )
    words = apply_text_udf(
        F.concat_ws(" ", "name", "found"), lambda: segment_record, "ARRAY<STRING>"
    )
    return materialize(
        keyed_df.join(counts_df, "key", "left").select("name", words.alias("words"))
    )


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes, stored as prior log-odds of blocking plus per-word log-odds."""

    lexicon: Lexicon
    prior: float
    evidence: dict[str, float]

    def block_probability(self, words: list[str]) -> float:
        log_odds = self.prior + sum(self.evidence.get(word, 0.0) for word in words)
        return (1 + math.tanh(log_odds / 2)) / 2


def fit_url_model(
    labelled_df: DataFrame, lexicon: Lexicon, max_examples: int = 200_000
) -> UrlModel:
    """Train on about ``max_examples`` distinct, non-null rows of ``url`` and ``blocked``.

    Every word in the sample is a feature, with no frequency cutoff. Smoothing is proportional to
    class size, so that rare words are not biased towards the minority class.
    """
    sample_df = sample_distinct(
        labelled_df.select("url", "blocked").dropna(), max_examples
    )
    address = F.concat(*parse_host_and_path(coalesce_empty("url")))
    examples_df = materialize(
        with_segmented_words(sample_df, address, lexicon, "url").select(
            "blocked", "words"
        )
    )
    class_aggs = F.count_if("blocked").alias("bad"), F.count_if(
        ~F.col("blocked")
    ).alias("good")
    n_blocked, n_allowed = examples_df.agg(*class_aggs).first()
    words_df = examples_df.select("blocked", F.explode("words").alias("word"))
    counts = words_df.groupBy("word").agg(*class_aggs).collect()

    n_blocked_words = sum(r.bad for r in counts)
    n_allowed_words = sum(r.good for r in counts)
    smoothing = 1 / max(n_blocked_words + n_allowed_words, 1)
    word_log_odds = {
        r.word: math.log(
            (r.bad / n_blocked_words + smoothing)
            / (r.good / n_allowed_words + smoothing)
        )
        for r in (counts if n_blocked_words and n_allowed_words else [])
    }
    return UrlModel(lexicon, math.log((n_blocked + 1) / (n_allowed + 1)), word_log_odds)


def label_pages(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    blocklist: Collection[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Return ``url`` and a derived ``blocked`` label for each page, ignoring words in the URL.

    A page that matches a rule gets that rule's verdict. Any other page is blocked if its ``html``,
    with tags stripped, contains a ``blocklist`` word, and gets a null label if ``html`` is null.
    """
    matcher = _RuleMatcher(rules)
    address = F.concat(*parse_host_and_path(coalesce_empty("url")))
    blocked_by_rule = (
        apply_text_udf(address, lambda: matcher.verdict, "STRING") == BLOCK
    )
    blocked_by_content = _contains_any_word(_strip_html_tags(F.col("html")), blocklist)
    return pages_df.select(
        "url", F.coalesce(blocked_by_rule, blocked_by_content).alias("blocked")
    )


class _RuleMatcher:
    """Finds the longest rule matching an address, in time nearly independent of the rule count."""

    def __init__(self, rules: Mapping[str, str]):
        if not set(rules.values()) <= {ALLOW, BLOCK}:
            raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
        self.verdicts = dict(rules)
        self._paths: dict[str, list[str]] = {}
        for rule in rules:
            host, slash, path_prefix = rule.partition("/")
            self._paths.setdefault(host, []).append(slash + path_prefix)
        self._depth = max((host.count(".") + 1 for host in self._paths), default=0)

    def longest(self, address: str) -> str | None:
        host = address.partition("/")[0]
        labels = host.rsplit(".", self._depth)
        path = address[len(host) :]
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        matches = [
            d + p for d in domains for p in self._paths.get(d, ()) if path.startswith(p)
        ]
        return max(
            matches, key=lambda r: (len(r), self.verdicts[r] == BLOCK), default=None
        )

    def verdict(self, address: str) -> str | None:
        return self.verdicts.get(self.longest(address))


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and
    ``block_probability``.

    A rule matches its host and all subdomains when the path starts with the rule's prefix. The
    longest match wins, and ties go to a blocking rule. If no rule matches, ``rule`` is null and the
    page is blocked when the model's probability exceeds ``block_threshold``.

    A null URL, or one without ``://``, has an empty host and path and is scored by the prior alone.
    Long URLs are not truncated. Duplicate rows and rows with null ids are preserved. Only
    ``page_id`` and ``url`` are read, so other columns cannot cause name collisions. Empty input
    gives empty output.
    """
    matcher = _RuleMatcher(rules)
    # Words are segmented upstream, so the scoring tasks do not need the lexicon.
    scorer = replace(model, lexicon=Lexicon({}, 0.0, 0))

    def classify_record(record: str) -> tuple:
        joined_words, _, address = record.partition("\n")
        rule = matcher.longest(address)
        words = joined_words.split()
        probability = scorer.block_probability(words)
        model_verdict = BLOCK if probability > block_threshold else ALLOW
        return rule, matcher.verdicts.get(rule, model_verdict), words, probability

    host, path = parse_host_and_path(coalesce_empty("url"))
    parsed_df = pages_df.select("page_id", host.alias("host"), path.alias("path"))
    schema = (
        "rule STRING, verdict STRING, words ARRAY<STRING>, block_probability DOUBLE"
    )
    address = F.concat("host", "path")
    result = apply_text_udf(
        F.concat_ws("\n", F.array_join("words", " "), address),
        lambda: classify_record,
        schema,
    )
    segmented_df = with_segmented_words(parsed_df, address, model.lexicon, "page_id")
    return segmented_df.select(*parsed_df.columns, F.inline(F.array(result)))


def evaluate_on_holdout(
    labelled_df: DataFrame,
    lexicon: Lexicon,
    blocklist: Collection[str] = BLOCKLIST_WORDS,
    holdout_fraction: float = 0.25,
) -> DataFrame:
    """Compute blocking ``precision`` and ``recall`` on a ``holdout_fraction`` of the hosts.

    Returns one row per ``method``: the ``model``, and a ``word list`` baseline that blocks hosts
    containing a ``blocklist`` word delimited by dots, dashes or digits. A metric is null when its
    denominator is zero.
    """
    examples_df = labelled_df.select("url", "blocked").dropna()
    examples_df = materialize(
        examples_df.withColumn("host", parse_host_and_path(F.col("url"))[0])
    )
    model = fit_url_model(
        examples_df.filter(~hash_sample_predicate(holdout_fraction, "host")), lexicon
    )
    holdout_df = examples_df.filter(
        hash_sample_predicate(holdout_fraction, "host")
    ).selectExpr("struct(url, blocked) AS page_id", "url")
    predictions_df = classify_urls(holdout_df, {}, model).select(
        "page_id.blocked",
        (F.col("verdict") == BLOCK).alias("model"),
        _contains_any_word(F.col("host"), blocklist).alias("word list"),
    )
    by_method = predictions_df.unpivot("blocked", None, "method", "blocks").groupBy(
        "method"
    )
    true_positives = F.count_if(F.col("blocks") & F.col("blocked"))
    return by_method.agg(
        F.count("*").alias("n_pages"),
        F.try_divide(true_positives, F.count_if("blocks")).alias("precision"),
        F.try_divide(true_positives, F.count_if("blocked")).alias("recall"),
    )


def fit_page_lexicon(pages_df: DataFrame) -> Lexicon:
    """Fit a lexicon on the ``html`` of all pages, with tags stripped."""
    return fit_lexicon(
        pages_df.select(_strip_html_tags(coalesce_empty("html")).alias("text")),
        BLOCKLIST_WORDS,
    )


def url_report(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Classify every page using the default rules, falling back to a model.

    The model is trained on ``url`` and ``blocked`` from ``labelled_df``, which defaults to the
    output of ``label_pages``.
    """
    pages_df = read_table(spark, data_dir, "pages")
    if labelled_df is None:
        labelled_df = materialize(label_pages(pages_df, DEFAULT_RULES))
    return classify_urls(
        pages_df, DEFAULT_RULES, fit_url_model(labelled_df, fit_page_lexicon(pages_df))
    )
