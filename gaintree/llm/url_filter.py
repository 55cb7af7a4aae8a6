"""Page filtering by URL allow and block rules, including pages that are aliases of a blocked URL.

Redirects and canonical links make URLs equivalent, and their connected components form alias groups. A block on one
member propagates to all members without a matching rule. An explicit allow takes precedence: it always applies to
its own URL, and blocks do not propagate in a group with an allowed member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from gaintree.llm.columns import ascii_lower, pack_rows, unpack_rows
from gaintree.llm.graphs import connected_components, with_components
from gaintree.operators.joins import lookup_join
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Each pattern captures the target URL of one tag type, regardless of attribute order.
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `alias_rule` to each row based on its `url`.

    Each rule has a `host`, a `path` and a `verdict` (allow or block). It matches URLs on its host or any subdomain
    by path prefix. The longest matching rule wins, with ties going to allow. `aliases` holds undirected edges between
    `url` and `target`; neither has to appear in `pages`. URLs that differ only in scheme, fragment or host case are
    treated as equal. For a page with no matching rule, `alias_rule` names the rule inherited from an alias. All
    other pages are allowed by default.

    A URL that is null or lacks `://` has an empty host and path and no aliases. Rules with a null host or an unknown
    verdict are ignored, and a null path matches all paths. Duplicate rows and alias cycles are supported. Existing
    columns with the output names are overwritten.
    """
    with scratch_tables(pages.sparkSession, "url-filter") as persist:
        aliases = persist(aliases.select("url", "target"))
        urls = pages.select("url").union(
            aliases.select(explode(array("url", "target")))
        )
        parsed_urls = persist(
            urls.withColumns(_parse_url(col("url"))).drop("url").filter("host != ''")
        )
        rules_by_host = materialize(
            _group_rules_by_host(parsed_urls, rules, persist), "url-rules"
        )
        n_rules = rules_by_host.agg(F.sum(size("rules"))).first()[0] or 0
        links = aliases.select(
            _resource_hash(col("url")).alias("node"),
            _resource_hash(col("target")).alias("other"),
        )
        members = with_components(
            _with_matching_rule(parsed_urls, rules_by_host, n_rules),
            connected_components(links, persist),
        )
        inherited_rules = materialize(
            _propagate_alias_rules(members, persist), "url-aliases"
        )

    pages_with_rules = _with_matching_rule(
        pack_rows(pages, **_parse_url(col("url"))), rules_by_host, n_rules
    )
    return unpack_rows(
        lookup_join(pages_with_rules, inherited_rules, "node", inherited_rules.count()),
        host=col("host"),
        path=col("path"),
        rule=col("own.rule"),
        verdict=when(
            coalesce("own.allows", "inherited.allows", lit(True)), ALLOW
        ).otherwise(BLOCK),
        alias_rule=when(isnull("own"), col("inherited.rule")),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract the `url` and `target` of every canonical link and meta refresh redirect anywhere in each page's `html`.

    Relative targets are resolved against the page's URL. Pages with a null `url` or `html` produce no rows.
    """
    references = concat(
        *(
            regexp_extract_all("html", lit(pattern))
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    extracted = pages.filter(isnotnull("url")).select(
        "url", explode(references).alias("reference")
    )
    reference = replace("reference", lit("&amp;"), lit("&"))
    return extracted.select("url", _resolve_url(col("url"), reference).alias("target"))


def _resolve_url(base_url: Column, reference: Column) -> Column:
    def prepend_base(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base_url, prefix_pattern, 0), reference)

    origin = regexp_extract(base_url, r"^[^/]*//[^/?#]*", 0)
    path_segments = split(regexp_extract(base_url, _URL_PARTS_PATTERN, 2), "/")
    dot_segments = regexp_extract(reference, r"^(?:\.\.?/)*+", 0)
    depth = greatest(
        size(path_segments) - 1 - regexp_count(dot_segments, lit(r"\.\./")), lit(1)
    )
    directory = array_join(F.slice(path_segments, 1, depth), "/")
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base(r"^[^/]*"))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(reference.startswith("#"), prepend_base(r"^[^#]*"))
        .otherwise(
            concat(
                origin, directory, lit("/"), substr(reference, length(dot_segments) + 1)
            )
        )
    )


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _resource_hash(url: Column) -> Column:
    """Hash a URL's normalized host, path and query, or return null if it has no host."""
    host = ascii_lower(_url_part(url, 1))
    path = _url_part(url, 2)
    return when(
        host != "",
        xxhash64(host, when(path == "", "/").otherwise(path), _url_part(url, 3)),
    )


def _parse_url(url: Column) -> dict[str, Column]:
    return {
        "host": ascii_lower(_url_part(url, 1)),
        "path": _url_part(url, 2),
        "node": _resource_hash(url),
    }


def _group_rules_by_host(
    parsed_urls: DataFrame, rules: DataFrame, persist: PersistFn
) -> DataFrame:
    """Collect the `rules` for each observed `host` and its parent domains. The maximum rule struct takes precedence."""
    domain = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(domain, path)
    rule = struct(
        length(name),
        (col("verdict") == ALLOW).alias("allows"),
        name.alias("rule"),
        path.alias("path"),
    )
    valid_rules = rules.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
    rules_by_domain = persist(
        valid_rules.groupBy(domain.alias("domain")).agg(
            collect_set(rule).alias("rules")
        )
    )
    n_rules, max_labels = rules_by_domain.agg(
        F.sum(size("rules")), F.max(size(split("domain", r"\.")))
    ).first()

    domains = array(
        *(
            substring_index("host", ".", -1 - n_dots)
            for n_dots in range(max_labels or 1)
        )
    )
    hosts = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(domains)))
    )
    matched_hosts = lookup_join(hosts, rules_by_domain, "domain", n_rules or 0).filter(
        isnotnull("rules")
    )
    return matched_hosts.groupBy("host").agg(
        flatten(collect_list("rules")).alias("rules")
    )


def _with_matching_rule(
    parsed_urls: DataFrame, rules_by_host: DataFrame, n_rules: int
) -> DataFrame:
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    return (
        lookup_join(parsed_urls, rules_by_host, "host", n_rules)
        .withColumn("own", array_max(matching_rules))
        .drop("rules")
    )


def _propagate_alias_rules(members: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each unmatched `node` with the rule `inherited` from its aliases. Allow takes precedence over block."""
    top_rule = F.max(when(isnotnull("own"), struct("own.allows", "own.rule"))).alias(
        "inherited"
    )
    components = members.groupBy("component").agg(
        top_rule, bool_or(isnull("own")).alias("has_heirs")
    )
    component_rules = persist(
        components.filter("has_heirs AND inherited IS NOT NULL").drop("has_heirs")
    )
    unmatched = members.filter(isnull("own")).select("node", "component")
    propagated = lookup_join(
        unmatched, component_rules, "component", component_rules.count()
    )
    return (
        propagated.filter(isnotnull("inherited")).select("node", "inherited").distinct()
    )
