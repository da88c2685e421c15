"""Infer route templates such as ``/p/*/*`` or ``/search?q=*`` from observed URLs.

Query values and numbers are always variable, and trailing slashes are ignored. Other segments are
classified one path level at a time, from the values that follow each prefix inferred so far:

* if visits are spread over many values, like product names, the whole position is variable;
* otherwise common values get their own routes, and the long tail is collapsed into a wildcard.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.measures import sums
from logweir.operators.ranking import top_n_per_group
from logweir.operators.skew import with_group_totals
from logweir.operators.windows import tumbling_counts
from logweir.sources.access_log import INVALID, hits
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import IterationMaterializer, materialize

_EXTENSION_PATTERN = r"(\.[A-Za-z][A-Za-z0-9]{0,4})?\z"
# A number, or a longer hexadecimal id or UUID with at least one digit.
_IDENTIFIER_PATTERN = (
    rf"\A(?:\d+|(?=[A-Fa-f-]*\d)[0-9A-Fa-f-]{{8,}}){_EXTENSION_PATTERN}"
)


def _wildcard(segment: Column) -> Column:
    """Replace a path segment with ``*``, preserving its file extension."""
    return F.concat(F.lit("*"), F.regexp_extract(segment, _EXTENSION_PATTERN, 1))


def _normalised_segments() -> Column:
    path = F.regexp_replace(F.substring_index("url", "?", 1), r"(?<=.)/\z", "")
    return F.transform(
        F.split(path, "/"),
        lambda segment: F.regexp_replace(segment, _IDENTIFIER_PATTERN, "*$1"),
    )


def _query_template() -> Column:
    """Build the query string template from sorted parameter names; empty if there is no query."""
    param_names = F.regexp_extract_all(
        F.regexp_extract("url", r"\?.*", 0), F.lit("[?&]([^&=]+)="), 1
    )
    joined_names = F.array_join(F.array_sort(F.array_distinct(param_names)), "=*&")
    query = F.when(joined_names == "", "?*").otherwise(
        F.concat(F.lit("?"), joined_names, F.lit("=*"))
    )
    return F.when(F.col("url").contains("?"), query).otherwise("")


def _classify_values(
    urls: DataFrame, min_cardinality: int, rare_share: float
) -> DataFrame:
    """Flag whether each ``value`` after a ``prefix`` is variable, with the prefix's URL count."""
    urls_at_level = urls.dropna(subset="value")
    value_counts = urls_at_level.groupBy("prefix", "value").agg(
        F.sum("visits").alias("n"), F.count("*").alias("urls")
    )
    prefix_aggregations = {
        "values": (F.sum, F.lit(1)),
        "prefix_urls": (F.sum, "urls"),
        "total": (F.sum, "n"),
        "information": (F.sum, F.col("n") * F.log("n")),
    }
    # Perplexity is the number of equally visited values that would give the same entropy.
    # A site's top level is never collapsed entirely, however many sections it has.
    perplexity = F.col("total") / F.exp(F.col("information") / F.col("total"))
    is_high_perplexity = (perplexity >= min_cardinality) & (F.col("prefix") != "")
    is_long_tail = (F.col("values") >= min_cardinality) & (
        F.col("n") < rare_share * F.col("total")
    )
    return with_group_totals(
        value_counts, ["prefix"], prefix_aggregations, ["value"]
    ).select(
        "prefix",
        "value",
        "prefix_urls",
        (is_high_perplexity | is_long_tail).alias("is_variable"),
    )


def _generalise_segments(level: int) -> Column:
    def replace_if_variable(segment: Column, index: Column) -> Column:
        is_variable = F.col("is_variable") & (index == level)
        return F.when(is_variable, _wildcard(segment)).otherwise(segment)

    return F.transform("segments", replace_if_variable).alias("segments")


def _find_high_cardinality_levels(urls: DataFrame, min_cardinality: int) -> list[int]:
    """Return the path levels with enough distinct values to contain variable segments."""
    values = urls.select(F.posexplode("segments").alias("level", "value")).filter(
        "level > 0"
    )
    candidate_levels = (
        values.distinct()
        .groupBy("level")
        .count()
        .filter(F.col("count") >= min_cardinality)
    )
    return sorted(row.level for row in candidate_levels.collect())


def infer_templates(
    url_visits: DataFrame, min_cardinality: int = 20, rare_share: float = 0.001
) -> DataFrame:
    """Add a ``template`` column to a table of ``visits`` per distinct ``url``."""
    url_materializer = IterationMaterializer("templates")
    value_materializer = IterationMaterializer("template-values")
    urls = materialize(
        url_visits.withColumn("segments", _normalised_segments()), "url-segments"
    )
    for level in _find_high_cardinality_levels(urls, min_cardinality):
        join_keys = {
            "prefix": F.array_join(F.slice("segments", 1, level), "/"),
            "value": F.get("segments", level),
        }
        urls, _ = url_materializer.advance(
            urls.withColumns(join_keys), urls=F.count("*")
        )
        values = _classify_values(urls, min_cardinality, rare_share)
        values, max_per_prefix = value_materializer.advance(
            values, urls=F.max("prefix_urls")
        )
        if max_per_prefix["urls"] < min_cardinality:
            break
        flagged_urls = urls.join(values.filter("is_variable"), list(join_keys), "left")
        urls = flagged_urls.select("url", "visits", _generalise_segments(level))
    template = F.concat(F.array_join("segments", "/"), _query_template())
    return urls.select("url", template.alias("template"), "visits")


def build_route_templates(lines: DataFrame) -> DataFrame:
    """Return each URL in a log with its template and visits. Join on ``url`` to group by route."""
    valid_hits = hits(lines).filter(F.col("url") != INVALID)
    return infer_templates(valid_hits.groupBy("url").agg(F.count("*").alias("visits")))


def find_top_routes(
    lines: DataFrame, period_seconds: int = 600, top: int = 10
) -> DataFrame:
    """Return the most visited templates per period, with their distinct URL counts."""
    valid_hits = hits(lines).filter(F.col("url") != INVALID)
    counts = tumbling_counts(
        valid_hits, ["url"], {"visits": F.count("*")}, period_seconds
    )
    counts = materialize(counts, "url-periods")
    templates = infer_templates(counts.groupBy("url").agg(*sums(["visits"]))).drop(
        "visits"
    )
    routes = counts.join(templates, "url").groupBy("window_end", "template")
    totals = routes.agg(*sums(["visits"]), F.count("*").alias("urls"))
    ranked = top_n_per_group(
        totals, ["window_end"], [F.desc("visits"), "template"], top
    )
    return ranked.select("window_end", "rank", "template", "visits", "urls")


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route template of every URL in the stored log."""
    return build_route_templates(ACCESS_LINES.read(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes per 10 minutes, grouping search and product URLs by template."""
    return find_top_routes(ACCESS_LINES.read(spark, data_dir))
