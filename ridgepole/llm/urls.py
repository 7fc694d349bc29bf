"""URL parsing, normalization and resolution, and extraction of canonical links and redirects from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from ridgepole.llm.relational import let, null_to_empty

_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER = r"^(utm_\w*|gclid|fbclid)(=|$)"
# Comments and scripts are matched too, so that tags inside them are skipped.
_HEAD_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:base|link|meta)\b[^<>]*+>)"
_HREF = r""".*?\shref\s*=\s*+["']?\s*+([^"'\s>]+)"""
_BASE = r"(?is)^<base" + _HREF
_CANONICAL = (
    r"""(?is)^<link(?=.*\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical["'\s/>])""" + _HREF
)
_REFRESH = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return translate(
        regexp_extract(null_to_empty(url), _PARTS, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(null_to_empty(url), _PARTS, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL to a struct of `host`, `path` and `query`, with tracking parameters removed."""
    parameters = split(
        substr(regexp_extract(null_to_empty(url), _PARTS, 3), lit(2)), "&"
    )
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)),
        "&",
    )
    return struct(
        url_host(url).alias("host"), url_path(url).alias("path"), query.alias("query")
    )


def resolve_url(link: Column, base: Column) -> Column:
    """Resolve a link against a base URL and return the absolute URL."""
    scheme, link_path = substring_index(base, "//", 1), regexp_extract(
        link, "^[^?#]*", 0
    )
    merged_path = concat(
        regexp_replace(url_path(base), r"/[^/]*+\z", ""), lit("/"), link_path
    )
    path = (
        when(link_path == "", url_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(merged_path)
    )
    same_origin_url = concat(
        scheme,
        lit("//"),
        url_host(base),
        let(path, _remove_dot_segments),
        regexp_extract(link, "[?#].*", 0),
    )
    return (
        when(link.rlike(r"^\w+:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .otherwise(same_origin_url)
    )


def declared_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract a (`source`, `target`) row for each canonical link and meta refresh redirect anywhere in a page's HTML.

    Relative links are resolved against the page's first `base` element, falling back to the page URL.
    """

    def extract_target(tag: Column) -> Column:
        link = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(link, lit("&amp;"), lit("&"))

    page_tags = pages.select(
        col(url).alias("source"),
        regexp_extract_all(html, lit(_HEAD_TAGS), 1).alias("tags"),
    )
    base_hrefs = array_remove(
        transform("tags", lambda tag: regexp_extract(tag, _BASE, 1)), ""
    )
    links = array_remove(transform("tags", extract_target), "")
    page_links = page_tags.select(
        "source", get(base_hrefs, 0).alias("base"), explode(links).alias("link")
    )
    links_with_base = page_links.withColumn(
        "base", coalesce(resolve_url(col("base"), col("source")), "source")
    )
    return links_with_base.select(
        "source", resolve_url(col("link"), col("base")).alias("target")
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    resolved_segments = aggregate(
        split(path, "/"), array().cast("array<string>"), apply_segment
    )
    return when(path.contains("/."), concat_ws("/", resolved_segments)).otherwise(path)
