"""URL filtering by explicit allow/block rules and host reputation, in pure Spark SQL.

A host's reputation is its bad page rate under a hierarchical beta-binomial model. Estimates from
few labelled pages are noisy, so a host's rate is shrunk towards the rest of its registered domain,
the domain's towards the rest of its suffix, and the suffix's towards the overall rate. The shrinkage
strength is estimated per level from the variance between siblings. A host is blocked only when the
lower bound of its posterior exceeds the threshold.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asin,
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sin,
    size,
    sqrt,
    struct,
    substring_index,
    when,
)

from curbside.llm.frames import (
    Stage,
    ascii_lower,
    let,
    evaluate_once,
    pack_rows,
    unpack_rows,
    workspace,
)
from curbside.sources.scratch import materialize

LEVELS = ("suffix", "domain", "host")

# Common second-level labels under country-code TLDs, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

# Bounds on a prior's weight, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationModel:
    """Beta posteriors of the bad page rate: a `mean` and a `weight` (in pages) per `level` and `name`."""

    posteriors: DataFrame
    overall_rate: float
    prior_weights: dict[str, float]
    suffixes: Collection[str]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`. Empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, without the query string or fragment. Empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def is_junk_page(
    html: Column, max_symbol_ratio: float = 0.1, min_distinct_ratio: float = 0.2
) -> Column:
    """Return whether the visible text is symbol-heavy or repetitive, as a heuristic label for unreviewed pages.

    The result is null if the page has no visible text.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
    )
    visible_text = regexp_replace(
        regexp_replace(html, markup_pattern, " "), r"&#?\w{1,8};", "&"
    )

    def is_junk(words: Column) -> Column:
        characters = array_join(words, "")
        symbol_count = regexp_count(characters, lit(r"[\p{Punct}&&[^.,'-]]"))
        is_noisy = symbol_count > max_symbol_ratio * length(characters)
        is_repetitive = size(array_distinct(words)) < min_distinct_ratio * least(
            size(words), lit(1000)
        )
        return when(size(words) > 0, is_noisy | is_repetitive)

    return let(regexp_extract_all(visible_text, lit(r"\S+"), 0), is_junk)


def fit_reputation(
    labels: DataFrame, *, suffixes: Collection[str] = ()
) -> ReputationModel:
    """Fit a reputation model to each row's `url` and boolean `bad` label, ignoring rows without a host or label.

    `suffixes` lists two-label public suffixes beyond the common country-code ones, such as
    `github.io`. Rows are not deduplicated. If there are no labels, every host has a rate of 0.
    """
    host_labels = labels.select(
        extract_host(col("url")).alias("address"),
        evaluate_once(col("bad").cast("int")).alias("bad"),
    )
    count_exprs = count("bad").alias("pages"), F.sum("bad").alias("bad")
    with workspace(labels.sparkSession) as stage:
        counts = host_labels.groupBy("address").agg(*count_exprs).filter("pages > 0")
        counts = stage(
            counts.select(
                *_host_hierarchy(col("address"), suffixes), "pages", "bad"
            ).filter(col("host") != "")
        )
        total_pages, bad_pages = counts.agg(F.sum("pages"), F.sum("bad")).first()
        rate = bad_pages / total_pages if total_pages else 0.0

        parents = counts.sparkSession.range(1).select(
            lit("").alias("name"),
            lit(rate).alias("mean"),
            lit((total_pages or 0) + WEAKEST_PRIOR).alias("weight"),
        )
        levels, weights = [], {}
        for parent, level in zip((lit(""), *map(col, LEVELS)), LEVELS, strict=False):
            groups = counts.groupBy(parent.alias("parent"), col(level).alias("name"))
            groups = stage(
                groups.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
            )
            parents, weights[level] = _fit_level_posteriors(groups, parents, stage)
            levels.append(parents.withColumn("level", lit(level)))
        return ReputationModel(
            materialize(levels[0].union(levels[1]).union(levels[2])),
            rate,
            weights,
            tuple(suffixes),
        )


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, and its host's `bad_rate` and `bad_rate_bound`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page is
    blocked when its host's rate exceeds `max_bad_rate` at the given `confidence`. A host without
    labels falls back to its prior, which is the global prior for a null or malformed URL.
    """
    classified = _with_verdicts(
        pages.select("page_id", "url"), reputation, rules, max_bad_rate, confidence
    )
    return classified.select(
        "row.page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def drop_blocked(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Keep only the rows whose `url` is allowed by `classify_urls`."""
    return unpack_rows(
        _with_verdicts(pages, reputation, rules, max_bad_rate, confidence).filter(
            col("verdict") == "allow"
        )
    )


def _fit_level_posteriors(
    groups: DataFrame, parents: DataFrame, stage: Stage
) -> tuple[DataFrame, float]:
    """Return one level's posteriors and its prior weight, estimated by the method of moments.

    A group's prior mean is its parent's posterior excluding the group's own pages, to avoid double counting.
    """
    pages = col("pages").cast("double")
    bad = col("bad")
    mean = col("mean")
    weight = col("weight")
    joined = groups.join(parents.withColumnRenamed("name", "parent"), "parent")
    bernoulli_variance = mean * (1 - mean)
    excess_variance, max_excess = joined.agg(
        F.sum(
            F.pow(bad - pages * mean, 2) / pages
            - bernoulli_variance * (1 - pages / weight)
        ),
        F.sum(bernoulli_variance * (pages - 1) * (1 - pages / weight)),
    ).first()
    estimate = (
        max_excess / excess_variance - 1
        if excess_variance and excess_variance > 0
        else STRONGEST_PRIOR
    )
    prior_weight = min(max(estimate, WEAKEST_PRIOR), STRONGEST_PRIOR)
    prior_mean = least(
        greatest((mean * weight - bad) / (weight - pages), lit(0.0)), lit(1.0)
    )
    posteriors = joined.select(
        "name",
        ((bad + prior_weight * prior_mean) / (pages + prior_weight)).alias("mean"),
        (pages + prior_weight).alias("weight"),
    )
    return stage(posteriors), prior_weight


def _with_verdicts(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule],
    max_bad_rate: float,
    confidence: float,
) -> DataFrame:
    rows = pack_rows(
        pages,
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    host_rates = materialize(
        _estimate_host_rates(
            rows.select(col("host").alias("address")).distinct(), reputation, confidence
        )
    )
    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    verdict = coalesce(
        rule[1], when(col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    )
    return rows.join(host_rates, "host", "left").withColumns(
        {"rule": rule[0], "verdict": verdict}
    )


def _estimate_host_rates(
    addresses: DataFrame, reputation: ReputationModel, confidence: float
) -> DataFrame:
    """Estimate each host's bad page rate. Each level without labels inherits its parent's mean and adds dispersion."""
    hosts = addresses.select(
        "address", *_host_hierarchy(col("address"), reputation.suffixes)
    )
    mean = lit(reputation.overall_rate)
    dispersion = lit(0.0)
    for level in LEVELS:
        lookup = reputation.posteriors.filter(col("level") == level)
        lookup = lookup.select(
            col("name").alias(level), struct("mean", "weight").alias(f"of_{level}")
        )
        hosts = hosts.join(lookup, level, "left")
        posterior = col(f"of_{level}")
        prior_dispersion = dispersion + (1 - dispersion) / (
            reputation.prior_weights[level] + 1
        )
        mean = coalesce(posterior["mean"], mean)
        dispersion = coalesce(1 / (posterior["weight"] + 1), prior_dispersion)
    bound = _lower_bound(mean, dispersion, confidence)
    return hosts.select(
        col("address").alias("host"),
        mean.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def _lower_bound(mean: Column, dispersion: Column, confidence: float) -> Column:
    """Approximate a lower quantile of a beta distribution with variance mean * (1 - mean) * dispersion.

    The arcsine square root transform makes the distribution approximately normal.
    """
    angle = asin(sqrt(mean)) - NormalDist().inv_cdf(confidence) * sqrt(dispersion) / 2
    return F.pow(sin(greatest(angle, lit(0.0))), 2)


def _host_hierarchy(address: Column, suffixes: Collection[str]) -> list[Column]:
    """Return a host's `LEVELS` after stripping user info, port and trailing dot. An IP address is its own domain."""
    host = regexp_replace(address, r"(?s)^.*@|\.?(:\d*)?\z", "")
    last_labels = [substring_index(host, ".", -num_labels) for num_labels in (1, 2, 3)]
    is_ip = host.rlike(r"^(\[.*\]|[\d.]+)$")
    has_long_suffix = last_labels[1].rlike(
        rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"
    ) | last_labels[1].isin(list(suffixes))
    suffix = (
        when(is_ip, "(ip)")
        .when(has_long_suffix, last_labels[1])
        .otherwise(last_labels[0])
    )
    domain = (
        when(is_ip, host)
        .when(has_long_suffix, last_labels[2])
        .otherwise(last_labels[1])
    )
    return [suffix.alias("suffix"), domain.alias("domain"), host.alias("host")]
