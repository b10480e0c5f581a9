"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import make_unique_column_name
from tillhouse.operators.skew import skew_aware_join
from tillhouse.sources.scratch import ScratchFolder, materialize

MAX_RATIO = 0.01
MIN_PAGES = 5

_WHITESPACE = " \t\x0b\x0c\r"
# Approximate cost of bucketing a key, per bucket, relative to one key comparison.
_BUCKETING_COST = 64


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites are not emptied.
    Text is split on line feeds, and whole lines are compared by 64-bit hash after trimming
    whitespace. A line counts once per page. Lines exactly at ``max_ratio`` and blank lines are
    always retained.

    Each row is one page and is returned with all its columns, even if it is a duplicate or has no
    lines left. If set, ``count_as`` names an output column for the number of lines removed. A null
    text counts as a page and stays null. Pages with a null host are grouped as one site.
    """
    site_col, boilerplate_col, lines_col, keys_col, matched_col, retained_col = (
        make_unique_column_name(name, pages)
        for name in ("site", "template", "lines", "keys", "found", "kept")
    )
    split_pages = pages.withColumns(
        {site_col: F.xxhash64(host), lines_col: F.split("text", "\n")}
    )
    split_pages = split_pages.withColumn(keys_col, F.transform(lines_col, _hash_line))
    boilerplate = _find_boilerplate_hashes(
        split_pages.select(site_col, keys_col).toDF("site", "keys"),
        max_ratio,
        min_pages,
    )
    matched_keys = F.coalesce(F.array_intersect(boilerplate_col, keys_col), F.array())
    # explode_outer stops Spark from inlining the hash set into the filter, which runs per line.
    annotated = (
        skew_aware_join(
            split_pages, boilerplate.toDF(site_col, boilerplate_col), [site_col], "left"
        )
        .withColumn(
            matched_col,
            F.explode_outer(F.transform(F.array(matched_keys), _build_hash_set)),
        )
        .withColumn(
            retained_col,
            F.filter(
                lines_col,
                lambda _, i: ~_hash_set_contains(matched_col, F.get(keys_col, i)),
            ),
        )
    )
    output_cols = {"text": F.array_join(retained_col, "\n")}
    if count_as:
        output_cols[count_as] = F.coalesce(
            F.array_size(lines_col) - F.array_size(retained_col), F.lit(0)
        )
    return annotated.withColumns(output_cols).drop(
        site_col, boilerplate_col, lines_col, keys_col, matched_col, retained_col
    )


def _build_hash_set(keys: Column) -> Column:
    """Build a hash set, since Spark's linear array and map lookups are slow on long pages."""
    num_buckets = F.floor(F.sqrt(F.size(keys) / _BUCKETING_COST)) + 1
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda bucket: F.filter(keys, lambda key: F.pmod(key, num_buckets) == bucket),
    )


def _hash_set_contains(buckets_col: str, key: Column) -> Column:
    return F.array_contains(
        F.get(buckets_col, F.pmod(key, F.size(buckets_col)).cast("int")), key
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one array of boilerplate line hashes per site. Only hashes are shuffled.

    The array size is bounded regardless of a site's page count: fewer than
    ``mean lines per page / max_ratio`` lines can appear on more than ``max_ratio`` of its pages.
    """
    page_lines = pages.select(
        "site", F.explode_outer(F.array_distinct("keys")).alias("key")
    )
    line_counts = page_lines.groupBy("site", "key").agg(
        F.count("*").alias("line_pages")
    )
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    is_repeated = (F.col("line_pages") >= min_pages) & (
        F.col("key") != _hash_line(F.lit(""))
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        line_stats = skew_aware_join(
            scratch.keep(line_counts.filter(is_repeated)),
            scratch.keep(site_totals),
            ["site"],
        )
        frequent_lines = line_stats.filter(
            F.col("line_pages") / F.col("site_pages") > max_ratio
        )
        return materialize(
            frequent_lines.groupBy("site").agg(F.collect_list("key").alias("keys"))
        )
