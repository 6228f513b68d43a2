"""URL classification by explicit rules and learned path templates, using built-in Spark functions.

Each host's paths form a tree, which is generalised top-down, one level at a time:

1. Numbers and long hexadecimal ids in a segment are normalised to ``{n}`` and ``{id}``.
2. Sibling branches with too few distinct paths are collapsed into one wildcard, ``*``.
3. Siblings whose unwanted-page rates don't differ significantly are merged, e.g. ``{blog+2}`` for
   ``blog`` and two others. Their subtrees are merged too, which pools their label counts.

A path's template is its sequence of nodes in that tree. Every step is a count aggregation and a join
that Spark can split, so no single task has to process all of a host's pages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from chartwork.llm.frames import pack_row, unpack_row
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize, materialize_steps

ALLOW, BLOCK = "allow", "block"

# URL keywords that indicate gambling, pharmacy, adult and spam sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDRESS_KEYS = ["host", "path"]
_COUNT_COLUMNS = ["paths", "labelled", "unwanted"]
_PURITY_BANDS = 5


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning and classifying path templates.

    A branch with fewer than ``min_paths`` distinct paths is collapsed into the wildcard. A branch is not
    merged if it differs from its pooled siblings by more than ``max_z`` standard errors. The tree has
    ``depth`` levels, and the last holds the remainder of any longer path. A template's purity is its
    fraction of unwanted pages after adding a pseudocount of ``smoothing`` to each class. Templates with
    a purity of at least ``block_purity`` are blocked.
    """

    min_paths: int = 5
    max_z: float = 2.0
    depth: int = 6
    smoothing: float = 1.0
    block_purity: float = 0.8

    def purity(self) -> Column:
        """Return the smoothed ratio of ``unwanted`` to ``labelled`` pages."""
        return try_divide(
            col("unwanted") + self.smoothing, col("labelled") + 2 * self.smoothing
        )


def has_spam_word(url: Column | str) -> Column:
    """Check whether a URL contains any of :data:`SPAM_WORDS`. Use as a weak label if no better one exists."""
    return regexp_like(url, lit(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    is_unwanted: Column | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` columns for each ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the page's path. The longest matching rule applies, and block rules win ties.
    Rules containing nulls are ignored. Unmatched pages get their template's verdict. Templates are learned
    from rule verdicts and, where no rule matches, from the boolean ``is_unwanted`` (null if unlabelled).

    A URL that is null or lacks ``://`` gets an empty host and path. Duplicate rows are preserved and
    counted individually. The added columns overwrite existing columns of the same name.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    address_cols = [_ascii_lower(host).alias("host"), path.alias("path")]
    label = (lit(None) if is_unwanted is None else is_unwanted).cast("boolean")

    def classify_addresses() -> DataFrame:
        addresses_df = materialize(
            _labelled_addresses(
                pages_df.select(*address_cols, label.alias("label")), rules_df
            )
        )
        scored_df = lookup_join(
            addresses_df.drop(*_COUNT_COLUMNS),
            _learn_templates(addresses_df, tree),
            ["host", "shape"],
        )
        template_verdict = when(col("purity") >= tree.block_purity, BLOCK).otherwise(
            ALLOW
        )
        return scored_df.withColumn(
            "verdict", coalesce("verdict", template_verdict)
        ).drop("shape")

    verdicts_df = materialize_steps(pages_df.sparkSession, classify_addresses)
    classified_df = lookup_join(
        pack_row(pages_df, *address_cols), verdicts_df, _ADDRESS_KEYS
    )
    return unpack_row(
        classified_df, struct(*_ADDRESS_KEYS, "rule", "verdict", "template", "purity")
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _labelled_addresses(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each distinct host and path with its rule, label counts and normalised path (``shape``)."""
    count_exprs = map(
        expr,
        [
            "count(*) AS pages",
            "count(label) AS labelled",
            "count_if(label) AS unwanted",
        ],
    )
    addresses_df = materialize(pages_df.groupBy(*_ADDRESS_KEYS).agg(*count_exprs))
    joined_df = addresses_df.join(
        _match_rules(addresses_df, rules_df), _ADDRESS_KEYS, "left"
    )
    verdict = col("verdict")
    masked_path = regexp_replace("path", r"(?i)\b[0-9a-f][0-9a-f-]{15,127}+\b", "{id}")
    return joined_df.select(
        *_ADDRESS_KEYS,
        "rule",
        verdict,
        regexp_replace(masked_path, "[0-9]+", "{n}").alias("shape"),
        lit(1).alias("paths"),
        when(verdict.isNull(), col("labelled"))
        .otherwise(col("pages"))
        .alias("labelled"),
        coalesce((verdict == BLOCK).cast("int") * col("pages"), "unwanted").alias(
            "unwanted"
        ),
    )


def _match_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each address that matches a rule.

    Each address is expanded into join keys: one per parent domain and distinct path prefix length in
    that domain's rules. The cost per address therefore doesn't grow with the number of rules for its host.
    """
    rules_df = drop_null_rows(rules_df, "host", "path", "verdict").select(
        _ascii_lower(col("host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    )
    max_domain_depth = rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, max_domain_depth + 1)
        )
    )
    candidates_df = addresses_df.select(
        *_ADDRESS_KEYS, explode(array_distinct(domains)).alias("domain")
    )
    lengths_df = rules_df.select("domain", length("prefix").alias("length")).distinct()
    prefixes_df = lookup_join(candidates_df, lengths_df, "domain", "inner").filter(
        col("length") <= length("path")
    )
    prefixes_df = prefixes_df.withColumn("prefix", left("path", "length"))
    matched_df = lookup_join(prefixes_df, rules_df, ["domain", "prefix"], "inner")
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    )
    return matched_df.groupBy(*_ADDRESS_KEYS).agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _learn_templates(addresses_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` for each host and shape, with its ``purity`` (null if it has no labelled pages)."""
    segments = F.slice(split("shape", "/", tree.depth + 1), 2, tree.depth)
    shapes_df = _sum_counts(addresses_df, "host", "shape").withColumns(
        {"segments": segments, "template": lit("")}
    )
    shapes_df = materialize(shapes_df)
    for level in range(shapes_df.agg(zeroifnull(F.max(size("segments")))).first()[0]):
        shapes_df = shapes_df.withColumn("segment", get("segments", level))
        names_df = _branch_names(drop_null_rows(shapes_df, "segment"), tree)
        joined_df = lookup_join(shapes_df, names_df, ["host", "template", "segment"])
        shapes_df = materialize(
            joined_df.withColumn("template", concat_ws("/", "template", "name")).drop(
                "name"
            )
        )
    purity_df = _sum_counts(shapes_df, "host", "template").filter("labelled > 0")
    purity_df = purity_df.select("host", "template", tree.purity().alias("purity"))
    return lookup_join(
        shapes_df.select("host", "shape", "template"), purity_df, ["host", "template"]
    )


def _branch_names(shapes_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Map each ``segment`` under a host's ``template`` to its ``name`` in the generalised tree."""
    parent_keys = ["host", "template"]
    segment_or_wildcard = when(col("paths") < tree.min_paths, "*").otherwise(
        col("segment")
    )
    segments_df = _sum_counts(shapes_df, *parent_keys, "segment").withColumn(
        "branch", segment_or_wildcard
    )
    branches_df = _sum_counts(segments_df, *parent_keys, "branch").filter(
        "labelled > 0"
    )
    branches_df = branches_df.withColumn("band", floor(tree.purity() * _PURITY_BANDS))

    # Group siblings by purity band and z-test each one against its band's pooled rate.
    band_keys = [*parent_keys, "band"]
    rates_df = _sum_counts(branches_df, *band_keys).select(
        *band_keys, expr("unwanted / labelled AS rate")
    )
    expected = col("labelled") * col("rate")
    within_max_z = (col("unwanted") - expected) ** 2 <= tree.max_z**2 * expected * (
        1 - col("rate")
    )
    mergeable_df = materialize(
        lookup_join(branches_df, rates_df, band_keys)
        .filter(within_max_z)
        .select(*band_keys, "branch")
    )
    merged_name = format_string("{%s+%d}", F.min("branch"), count("*") - 1)
    merged_df = mergeable_df.groupBy(*band_keys).agg(
        when(count("*") > 1, merged_name).alias("name")
    )
    renamed_df = lookup_join(
        segments_df,
        lookup_join(mergeable_df, merged_df, band_keys),
        [*parent_keys, "branch"],
    )
    return renamed_df.select(
        *parent_keys, "segment", coalesce("name", "branch").alias("name")
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
