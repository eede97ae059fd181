"""Redirect-aware URL filtering.

URLs connected by redirects or canonical links are aliases of one resource. A block on any alias propagates to the
others, unless one of them is explicitly allowed. Only DataFrame functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm.support import urls
from ticketrail.llm.support.components import connected_components
from ticketrail.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_HOST_LABELS = 127

# Comments and scripts are matched but not captured, so tags inside them are ignored.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_PATTERN = r"""(?is)\Alink\b.*\srel\s*=\s*(?:["'][^"']*\b)?canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)\Ameta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
)


def build_rule_table(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a mapping such as `{"example.com/forum/": "block"}`."""
    if not set(actions.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's action is {ALLOW!r} or {BLOCK!r}.")
    pairs = F.arrays_zip(
        *(
            F.lit(list(values)).cast("array<string>")
            for values in (actions, actions.values())
        )
    )
    rules_df = (
        spark.range(1, numPartitions=1).select(F.inline(pairs)).toDF("rule", "action")
    )
    host = F.substring_index("rule", "/", 1)
    path = F.regexp_extract("rule", "/.*", 0)
    return rules_df.select(host.alias("host"), path.alias("path"), "action")


def extract_url_aliases(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the absolute `source` and `target` URLs of every canonical link and meta refresh redirect in the pages.

    Pages with null or empty HTML yield no aliases, duplicate pages yield duplicates, and empty input yields no rows.
    """
    tags = F.array_remove(
        F.regexp_extract_all(html_col, F.lit(_LINK_TAG_PATTERN), 1), ""
    )
    tags_df = pages_df.select(
        F.col(url_col).alias("source"), F.explode_outer(tags).alias("tag")
    )
    canonical = F.when(
        F.col("tag").rlike(_CANONICAL_PATTERN),
        F.regexp_extract("tag", _HREF_PATTERN, 1),
    )
    refresh = F.when(
        F.col("tag").rlike(_META_REFRESH_PATTERN),
        F.regexp_extract("tag", _REFRESH_URL_PATTERN, 1),
    )
    link = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    links_df = tags_df.select("source", link.alias("link")).filter(F.col("link") != "")
    return links_df.select(
        "source", urls.resolve_url(F.col("source"), F.col("link")).alias("target")
    )


def apply_url_rules(
    df: DataFrame, rules_df: DataFrame, aliases_df: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `alias_rule` to every row.

    `rules_df` has `host`, `path` and `action`. A rule matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest match is reported in `rule` and always sets the verdict; allow wins ties.

    `aliases_df` has the `source` and `target` URLs of redirects and canonical links. Aliases are transitive, including
    through cycles and URLs absent from `df`. A URL with no matching rule inherits one from its aliases, reported in
    `alias_rule`, with allow taking precedence over block. If no rule applies, the verdict defaults to allow.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed. Rules and aliases with
    nulls are ignored, except that a null path matches every path. Duplicate rows get the same verdict, and empty input
    yields empty output. Existing columns with the five output names are overwritten; others pass through.
    """
    edge_cols = [urls.address(F.col(name)).alias(name) for name in ("source", "target")]
    components_df = connected_components(aliases_df.select(*edge_cols)).toDF(
        "address", "component"
    )
    keyed_df = df.select(
        F.struct("*").alias("row"), urls.address(F.col(url_col)).alias("address")
    )
    addresses_df = keyed_df.select("address").union(components_df.select("address"))
    matched_df = materialize(_match_longest_rules(addresses_df, rules_df), "url-rules")

    precedence = F.struct("own.allows", "own.length", "own.rule")
    component_rules_df = (
        components_df.join(matched_df, "address")
        .groupBy("component")
        .agg(F.max(precedence).alias("inherited"))
    )
    inherited_df = components_df.join(
        materialize(component_rules_df, "alias-rules"), "component"
    ).select("address", "inherited")
    decisions_df = materialize(
        matched_df.join(inherited_df, "address", "full"), "url-decisions"
    )

    is_allowed = F.coalesce("own.allows", "inherited.allows", F.lit(True))
    output_row = (
        F.col("row")
        .withField("host", urls.host(F.col("address")))
        .withField("path", urls.path(F.col("address")))
        .withField("rule", F.col("own.rule"))
        .withField("verdict", F.when(is_allowed, ALLOW).otherwise(BLOCK))
        .withField("alias_rule", F.when(F.col("own").isNull(), F.col("inherited.rule")))
    )
    return (
        keyed_df.join(decisions_df, "address", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _match_longest_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each matched `address` with its longest rule as `own`, using an equi-join on the host's domain suffixes."""
    valid_rules_df = rules_df.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        F.lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("action") == ALLOW).alias("allows"),
    )
    address = F.col("address")
    parsed_df = addresses_df.select(
        address, urls.host(address).alias("host"), urls.path(address).alias("path")
    )
    domains_df = parsed_df.select(
        address, "path", F.explode(_domain_suffixes(F.col("host"))).alias("domain")
    )
    matched_df = domains_df.join(materialize(valid_rules_df, "rules"), "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    rule = F.concat("domain", "prefix")
    longest_rule = F.max(
        F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
    )
    return matched_df.groupBy("address").agg(longest_rule.alias("own"))


def _domain_suffixes(host: Column) -> Column:
    """Return `c`, `b.c` and `a.b.c` for `a.b.c`. No domain name, and so no rule, exceeds `MAX_HOST_LABELS` labels."""
    num_labels = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(MAX_HOST_LABELS))
    label_counts = F.sequence(F.lit(1), num_labels)
    return F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
