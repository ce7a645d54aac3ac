"""URL filtering: allow or block pages by explicit rules, falling back to host reputation.

A host's reputation is its bad-page rate, estimated by hierarchical empirical Bayes. Host rates are distributed around
their registered domain's rate, domain rates around their public suffix's, and suffix rates around the global rate.
Each level is a beta distribution whose dispersion is estimated from the labelled pages. A host with few labels is
therefore shrunk towards its prior, while one with many relies on its own data. A host is blocked only when its
posterior lower bound exceeds the threshold, so a couple of bad pages do not block a site, but an unlabelled host
under a spam domain is blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from aquatally.execution import Store, materialize, working_tables
from aquatally.llm.columns import join_lookup, record, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. Other hosts use their last label as the suffix; pass a full list for accuracy.
TWO_LABEL_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw edu.au gov.au"
    " gov.uk ne.jp net.au or.jp org.au org.uk blogspot.com github.io"
).split()

_LEVELS = ("host", "domain", "suffix", "web")
# Variance estimates are unreliable for a level with few groups, so its correlation is shrunk towards this default.
_DEFAULT_CORRELATION = 0.1
_MIN_CORRELATION = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def estimate_host_reputation(
    page_labels: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Return each host's labelled and bad_pages counts, and the posterior alpha and beta of its bad-page rate.

    ``page_labels`` has one row per page, with its url and a boolean ``bad`` label that is null if unknown.
    Unlabelled hosts inherit a prior from their ancestors; with no labels at all, the estimated rate is 0.5.
    Userinfo, ports and trailing dots are stripped from hosts, and an IP address is treated as its own domain.
    """
    with working_tables(page_labels.sparkSession) as store:
        hosts = store(
            page_labels.groupBy(_normalize_host(url_host(col("url"))).alias("host"))
            .agg(F.count("bad").alias("labelled"), count_if("bad").alias("bad_pages"))
            .withColumns(_host_ancestors(col("host"), suffixes))
            .withColumns(
                {
                    "n": col("labelled").cast("double"),
                    "k": col("bad_pages").cast("double"),
                }
            )
        )
        levels, correlations = [hosts], []
        for depth in range(1, len(_LEVELS)):
            correlations.append(
                _estimate_intraclass_correlation(levels[-1], _LEVELS[depth])
            )
            counts = _effective_counts(correlations[-1])
            levels.append(
                store(
                    levels[-1]
                    .groupBy(*_LEVELS[depth:])
                    .agg(*(F.sum(counts[c]).alias(c) for c in counts))
                )
            )
        posterior = levels.pop().selectExpr(
            "web", "1 + k AS alpha", "1 + n - k AS beta"
        )
        for parent_col in reversed(_LEVELS[1:]):
            posterior = _compute_posterior(
                levels.pop(), posterior, parent_col, correlations.pop(), store
            )
        return materialize(
            posterior.select("host", "labelled", "bad_pages", "alpha", "beta")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: DataFrame,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add host, path, rule, verdict, bad_share (the host's posterior mean) and bad_share_bound (its lower bound).

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, rule is null and
    the page is blocked if its host's bad-page rate exceeds ``max_bad_share`` at the given ``confidence``.
    A URL that is null or has no ``://`` has an empty host and path, and that host is scored like any other. Hosts
    missing from ``reputation`` are allowed by default, with null bad_share and bad_share_bound.
    """
    url = col("url")
    parsed = with_struct_fields(pages, record(host=url_host(url), path=url_path(url)))
    joined, lookup_col = join_lookup(
        parsed, reputation, {"host": _normalize_host(col("host"))}, salt=url
    )
    alpha = col(lookup_col)["alpha"]
    beta = col(lookup_col)["beta"]
    bound = beta_lower_bound(alpha, beta, confidence)
    rule_cases = [
        when(
            rule.fits(col("host"), col("path")),
            record(rule=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    fallback = record(
        rule=lit(None).cast("string"),
        verdict=when(bound > max_bad_share, BLOCK).otherwise(ALLOW),
    )
    verdict = coalesce(*rule_cases, fallback).withField(
        "bad_share", alpha / (alpha + beta)
    )
    return with_struct_fields(joined, verdict.withField("bad_share_bound", bound)).drop(
        lookup_col
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower quantile of a beta distribution with the Wilson score bound, which accounts for skewness."""
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta
    mean = alpha / n
    return (
        mean + z**2 / (2 * n) - z * sqrt(mean * (1 - mean) / n + z**2 / (4 * n * n))
    ) / (1 + z**2 / n)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")


def _host_ancestors(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    suffix_depth = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_depth = when(
            substring_index(host, ".", -count).isin(list(suffixes)), count
        ).otherwise(suffix_depth)
    is_ip_address = host.rlike(r"^(\[.*\]|[\d.]+)$")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    return {
        "domain": when(is_ip_address, host).otherwise(
            get_last_labels(suffix_depth + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
        "web": lit(""),
    }


def _estimate_intraclass_correlation(groups: DataFrame, parent_col: str) -> float:
    """Estimate the correlation between pages in the same group by ANOVA, controlling for the parent group.

    This is the beta-binomial overdispersion. The matching prior has an effective sample size of 1 / correlation - 1.
    """
    by_parent = groups.filter("n > 0").groupBy(parent_col)
    agg_exprs = {
        "between": "sum(k * k / n) - sum(k) * sum(k) / sum(n)",
        "within": "sum(k) - sum(k * k / n)",
        "between_freedom": "count(*) - 1",
        "within_freedom": "sum(n) - count(*)",
        "sizes": "sum(n) - sum(n * n) / sum(n)",
    }
    parent_stats = by_parent.agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items())
    )
    ss_between, ss_within, dof_between, dof_within, size_factor = parent_stats.agg(
        *map(F.sum, agg_exprs)
    ).first()
    if not dof_between or dof_within < 1 or ss_between + ss_within < 1e-9:
        return _DEFAULT_CORRELATION
    var_within = ss_within / dof_within
    var_between = max(0.0, (ss_between - dof_between * var_within) / size_factor)
    estimate = (
        dof_between * var_between / (var_between + var_within) + _DEFAULT_CORRELATION
    ) / (dof_between + 1)
    return max(_MIN_CORRELATION, estimate)


def _effective_counts(correlation: float) -> dict[str, Column]:
    """Divide a group's counts by the design effect, so even a very large group has bounded weight in its parent."""
    return {
        name: col(name) / (1 + greatest(col("n") - 1, lit(0.0)) * correlation)
        for name in ("n", "k")
    }


def _compute_posterior(
    groups: DataFrame,
    parents: DataFrame,
    parent_col: str,
    correlation: float,
    store: Store,
) -> DataFrame:
    """Compute each group's posterior by updating a leave-one-out prior from its parent with the group's own counts."""
    join_keys = {parent_col: col(parent_col)}
    joined, lookup_col = join_lookup(
        groups,
        parents.select(parent_col, "alpha", "beta"),
        join_keys,
        salt=col(groups.columns[0]),
    )
    group_counts = _effective_counts(correlation)
    parent_weight = (
        col(lookup_col)["alpha"] + col(lookup_col)["beta"] - group_counts["n"]
    )
    mean = (col(lookup_col)["alpha"] - group_counts["k"]) / parent_weight
    # The prior's variance reflects both between-group variance and uncertainty in the parent's rate.
    concentration = 1 / (correlation + (1 - correlation) / (parent_weight + 1)) - 1
    params = {
        "alpha": mean * concentration + col("k"),
        "beta": (1 - mean) * concentration + col("n") - col("k"),
    }
    return store(joined.withColumns(params).drop(lookup_col))
