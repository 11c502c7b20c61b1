"""Filter URLs using explicit rules and empirical Bayes host reputation scores.

The bad-page rate follows a hierarchical beta model: a host's prior is centred on the rate of its
registered domain, the domain's on that of its suffix, and the suffix's on the global rate. The
prior strength at each level is estimated from the data. Hosts with few labelled pages therefore
shrink towards their parent's rate, while hosts with many stay close to their observed rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.grams import ascii_lower
from fxstrata.llm.rows import salted_left_join
from fxstrata.sources.scratch import run_with_scratch_cleanup, materialize

# Common two-label public suffixes. For all other hosts, the last label is used as the suffix.
TWO_LABEL_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.jp co.kr co.in co.nz co.za "
    "com.ar com.br com.cn com.mx com.tr blogspot.com github.io"
).split()

# Keywords for gambling, adult, pharmacy and advertising spam.
SPAM_TERMS = (
    "casino bets betting poker adult porn xxx pills viagra cialis spam ads".split()
)

# Minimum and maximum prior strength, as a pseudo-count of pages.
PRIOR_PAGES_RANGE = (2.0, 200.0)

_LEVELS = ("suffix", "domain", "site")


@dataclass(frozen=True)
class Rule:
    """Applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) using labelled `outcomes` (`url`, `bad`).

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    a page is blocked when its host's bad-page rate exceeds `max_bad_rate` at `confidence`.

    Returns one row per page: `page_id`, `host`, `path`, `rule`, `verdict` (allow or block), and
    the host's posterior mean `bad_rate` with its `lower_bound`.

    A URL that is null or lacks `://` has an empty host and path and no reputation, and is allowed.
    Outcomes with such a URL or a null `bad` are ignored, and outcomes are not deduplicated. Null
    and duplicate ids pass through. Other columns are ignored.
    """

    def job() -> DataFrame:
        parsed_pages = pages.select("page_id", *_extract_host_and_path()).withColumn(
            "site", _normalize_host()
        )
        labelled = outcomes.select(
            *_extract_host_and_path(), F.col("bad").cast("boolean")
        )
        observations = labelled.select(
            _normalize_host().alias("site"), "bad"
        ).unionByName(parsed_pages.select("site"), allowMissingColumns=True)
        reputations = materialize(
            _compute_site_reputations(observations, suffixes, confidence)
        )

        rule = _match_longest_rule(rules)
        reputation_verdict = F.when(
            F.col("lower_bound") > max_bad_rate, "block"
        ).otherwise("allow")
        return salted_left_join(
            parsed_pages, reputations, "site", F.struct("page_id", "path")
        ).select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
            "bad_rate",
            "lower_bound",
        )

    return run_with_scratch_cleanup(pages.sparkSession, job)


def label_spam_pages(
    pages: DataFrame, terms: Sequence[str] = SPAM_TERMS, max_symbol_share: float = 0.08
) -> DataFrame:
    """Generate heuristic outcomes for an unlabelled crawl (`url`, `html`).

    A page is `bad` if its URL contains one of `terms` as a whole word, or if the share of symbols
    in its visible text exceeds `max_symbol_share`. With no URL match and no text, `bad` is null.
    """
    markup = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
    has_spam_term = F.col("url").rlike(rf"(?i)(?<![a-z])(?:{'|'.join(terms)})(?![a-z])")
    symbol_count = F.regexp_count("visible", F.lit(r"[!#$%&*|]"))
    is_symbol_heavy = F.try_divide(symbol_count, F.length("visible")) > max_symbol_share
    return pages.select(
        "url", F.regexp_replace("html", markup, "").alias("visible")
    ).select("url", (has_spam_term | is_symbol_heavy).alias("bad"))


def _extract_host_and_path() -> tuple[Column, Column]:
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = ascii_lower(F.regexp_extract(url, pattern, 1))
    return host.alias("host"), F.regexp_extract(url, pattern, 2).alias("path")


def _normalize_host() -> Column:
    """Strip user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_rule)


def _compute_site_reputations(
    observations: DataFrame, suffixes: Sequence[str], confidence: float
) -> DataFrame:
    """Compute `bad_rate` and `lower_bound` for every `site`, including those without outcomes."""
    labels = F.split("site", r"\.")
    suffix_length = F.substring_index("site", ".", -2).isin(*suffixes).cast("int") + 1

    def take_last_labels(count: Column) -> Column:
        last_labels = F.array_join(
            F.slice(labels, -F.least(count, F.size(labels)), count), "."
        )
        return F.when(F.col("site").rlike(r"^[0-9.]+$|^\["), F.col("site")).otherwise(
            last_labels
        )

    sites = materialize(
        observations.filter("site != ''")
        .groupBy("site")
        .agg(F.count_if("bad").alias("bad"), F.count("bad").alias("seen"))
        .withColumns(
            {
                "suffix": take_last_labels(suffix_length),
                "domain": take_last_labels(suffix_length + 1),
            }
        )
    )
    totals = [F.sum("bad").alias("bad"), F.sum("seen").alias("seen")]
    n_bad, n_seen = (total or 0 for total in sites.agg(*totals).first())

    posteriors = None
    for depth, level in enumerate(_LEVELS):
        groups = sites.groupBy(*_LEVELS[: depth + 1]).agg(*totals)
        if posteriors is None:
            groups = groups.withColumns(
                {"alpha": F.lit(n_bad + 1.0), "weight": F.lit(n_seen + 2.0)}
            )
        else:
            parent = _LEVELS[depth - 1]
            groups = salted_left_join(
                materialize(groups), posteriors, parent, F.col(level)
            )
        posteriors = _with_beta_posterior(materialize(groups), level)

    rate = F.col("alpha") / F.col("weight")
    bound = _wilson_lower_bound(
        F.col("alpha"), F.col("weight") - F.col("alpha"), confidence
    )
    return posteriors.select("site", rate.alias("bad_rate"), bound.alias("lower_bound"))


def _with_beta_posterior(groups: DataFrame, level: str) -> DataFrame:
    """Compute each group's posterior Beta(`alpha`, `weight` - `alpha`) from that of its parent.

    The prior mean is the parent's mean excluding the group's own pages, to avoid double counting.
    The prior strength is estimated from the overdispersion of the groups around their prior means.
    """
    n_bad, n_seen = F.col("bad"), F.col("seen")
    prior = (F.col("alpha") - n_bad) / (F.col("weight") - n_seen)
    prior = F.greatest(F.least(prior, F.lit(1 - 1e-6)), F.lit(1e-6))
    variance = prior * (1 - prior)
    excess_var, max_excess_var = (
        groups.filter(n_seen > 1)
        .agg(
            F.sum((n_bad - n_seen * prior) ** 2 / n_seen - variance),
            F.sum((n_seen - 1) * variance),
        )
        .first()
    )
    min_strength, max_strength = PRIOR_PAGES_RANGE
    if excess_var is None:
        strength = min_strength
    else:
        strength = (
            min(max(max_excess_var / excess_var - 1, min_strength), max_strength)
            if excess_var > 0
            else max_strength
        )
    alpha = strength * prior + n_bad
    weight = strength + n_seen
    return groups.select(level, alpha.alias("alpha"), weight.alias("weight"))


def _wilson_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided Wilson score lower bound for Beta(`alpha`, `beta`).

    The bound holds at approximately `confidence`. Unlike a normal approximation (Wald) bound, it
    stays conservative when all observed pages are bad.
    """
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta
    return (alpha + z**2 / 2 - z * F.sqrt(alpha * beta / n + z**2 / 4)) / (n + z**2)
