"""License detection: match notices and license files to templates; other files inherit their folder's license."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from ridgepole.errors import TooManyRowsError
from ridgepole.frames import create_local_df
from ridgepole.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from ridgepole.llm.relational import let, null_to_empty
from ridgepole.schemas import INT, TEXT, make_schema
from ridgepole.sources.scratch import Scratch

MIN_SIMILARITY = 0.6
# Cap the templates because they are broadcast. The limit is several times the size of the full SPDX license list.
MAX_TEMPLATE_CHARS = 20_000_000

LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
LEGAL_WORDS = (
    "licen",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "creative commons",
)
_COMMENT_LINE = r"^\s*(#|//|/\*|\*|--|;|%|<!--)"
_TERM = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
_POINT_ZERO = r"\.0(?<=\d\.0)(?!\d)"
# Used only when no known license is identified, in priority order.
_FALLBACK_LICENSES = [UNKNOWN, RIGHTS_RESERVED]


def scan_licenses(
    files: DataFrame,
    scratch: Scratch,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return each file's key, `repository`, `path`, `license`, `similarity`, `origin` and `license_path`.

    A file's own best match takes precedence, with origin `license_file` or `notice`. A file without a match uses the
    best license file in the nearest ancestor folder that has a recognized one, with origin `inherited`. Otherwise the
    origin is `none` and the other three license columns are null. Ties are broken by lowest identifier, then path.

    Text that resembles a template but has a different name or version is `UNKNOWN`, so it is not mistaken for that
    license or for its folder's. `UNKNOWN`, followed by a bare "all rights reserved", is a fallback that applies only
    when the file or folder names no known license.

    Null text is treated as empty, a null repository as a separate repository, and a null path as an unnamed file in
    the root folder. Null and duplicate keys pass through, since each row is evaluated by its own text and path. Other
    input columns are ignored.
    """
    path_parts = F.filter(
        split(null_to_empty(path), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    is_license_file = null_to_empty(try_element_at(path_parts, lit(-1))).rlike(
        LICENSE_FILE
    )
    parsed = scratch.pin(
        files.select(
            col(key).alias("key"),
            col(repository).alias("repository"),
            col(path).alias("path"),
            F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                "folders"
            ),
            is_license_file.alias("is_license_file"),
            _extract_license_passages(null_to_empty(text), is_license_file).alias(
                "passages"
            ),
        )
    ).withColumn("wording", sha2(to_json("passages"), 256))

    candidates = parsed.filter(size("passages") > 0)
    passages = candidates.select(
        "wording", posexplode("passages").alias("place", "passage")
    ).distinct()
    matches = match_templates(passages, ["wording", "place"], templates).filter(
        col("similarity") >= min_similarity
    )
    matches = matches.withColumn(
        "license", when(col("named"), col("license")).otherwise(UNKNOWN)
    )
    fallback_rank = array_position(lit(_FALLBACK_LICENSES), col("license"))
    sort_key = struct(fallback_rank, -col("similarity"), "license", "similarity")
    best_matches = scratch.pin(
        matches.groupBy("wording").agg(F.min(sort_key).alias("own"))
    )
    matched = candidates.join(best_matches, "wording", "left").unionByName(
        parsed.filter(size("passages") == 0), True
    )
    resolved = _with_inherited_license(
        scratch.pin(matched.drop("wording", "passages")), scratch
    )

    has_own_match = col("own").isNotNull()
    effective_match = coalesce("own", "nearest.own")
    origin = (
        when(has_own_match & col("is_license_file"), "license_file")
        .when(has_own_match, "notice")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    return resolved.select(
        col("key").alias(key),
        "repository",
        "path",
        effective_match["license"].alias("license"),
        effective_match["similarity"].alias("similarity"),
        origin.alias("origin"),
        when(has_own_match, col("path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
    )


def match_templates(
    passages: DataFrame, keys: Sequence[str], templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the keys, `license`, cosine `similarity` and `named` for each `passage` and template that share a term.

    Terms are words and version numbers, weighted by TF-IDF: sublinear term frequency (1 + log count) times smoothed
    inverse document frequency across licenses. Out-of-vocabulary terms, such as a copyright holder's name, get the
    minimum IDF, so a passage must be mostly license text to score highly. `named` is true when the passage contains
    one of the template's rarest words and every part of the identifier that appears in the template.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise TooManyRowsError(
            f"Expected at most {MAX_TEMPLATE_CHARS} characters of licence templates"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    corpus = create_local_df(
        passages.sparkSession,
        rows,
        make_schema(template=INT, license=TEXT, passage=TEXT),
    )
    corpus = _term_frequencies(corpus, ["template", "license"])
    licenses_with_term = size(collect_set("license").over(Window.partitionBy("term")))
    corpus = corpus.withColumn(
        "idf", 1 + log((1 + len(dict(templates))) / (1 + licenses_with_term))
    )
    is_name = array_contains(_extract_terms("license"), col("term"))
    by_template = Window.partitionBy("template")
    word_idf = when(col("term").rlike(r"\p{L}"), col("idf")).otherwise(0)
    name_count = count_if(is_name).over(by_template)
    is_rarest = word_idf == F.max(word_idf).over(by_template)
    corpus = corpus.withColumns(
        {"is_name": is_name, "names": name_count, "is_rarest": is_rarest}
    )
    posting = struct(
        "template",
        "license",
        col("weight").alias("template_weight"),
        "is_name",
        "names",
        "is_rarest",
    )
    index = (
        _unit_vectors(corpus, ["template"])
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )

    terms = _term_frequencies(passages.repartition(*keys), keys).join(
        broadcast(index), "term", "left"
    )
    products = _unit_vectors(terms.fillna({"idf": 1.0}), keys).select(
        *keys, "weight", inline("postings")
    )
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 6)
    is_named = ((count_if("is_name") == F.max("names")) & bool_or("is_rarest")).alias(
        "named"
    )
    return (
        products.groupBy(*keys, "template", "license")
        .agg(cosine.alias("similarity"), is_named)
        .drop("template")
    )


def _extract_terms(text: str) -> Column:
    return regexp_extract_all(
        regexp_replace(lower(text), _POINT_ZERO, ""), lit(_TERM), 0
    )


def _term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms = passages.select(*keys, explode(_extract_terms("passage")).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _unit_vectors(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = col("tf") * col("idf")
    return terms.withColumn(
        "weight", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    )


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate license passages from anywhere in a text.

    Candidates are the lines and comment blocks that contain a legal keyword. For a license file, they are the full
    text, its title (the first paragraph with a legal keyword) and the title's lines. Later paragraphs are not matched
    separately because they often mention other licenses.
    """

    def has_keyword(passage: Column) -> Column:
        return let(
            lower(passage),
            lambda lowered: reduce(or_, map(lowered.contains, LEGAL_WORDS)),
        )

    lines = split(text, "\n")
    comments = transform(
        lines, lambda line: when(line.rlike(_COMMENT_LINE), line).otherwise("")
    )
    comment_blocks = split(btrim(array_join(comments, "\n"), lit("\n")), "\n\n+")
    title = get(F.filter(split(text, r"\n\s*\n"), has_keyword), 0)
    license_file_passages = let(
        title, lambda paragraph: concat(array(text, paragraph), split(paragraph, "\n"))
    )
    candidates = when(is_license_file, license_file_passages).otherwise(
        concat(lines, comment_blocks)
    )
    return when(
        has_keyword(text), array_distinct(F.filter(candidates, has_keyword))
    ).otherwise(array())


def _with_inherited_license(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `nearest`, the best license file in the closest ancestor folder. Paths are joined per folder, not per file."""

    def folder_key(path_parts: Column) -> Column:
        return struct("repository", array_join(path_parts, "/").alias("name"))

    files = files.withColumn("folder", folder_key(col("folders")))
    by_folder = files.filter("is_license_file AND own IS NOT NULL").groupBy(
        col("folder").alias("ancestor")
    )
    licenses = scratch.pin(
        by_folder.agg(F.min(struct("own", "path")).alias("declared"))
    )
    depths = sequence(lit(0), size("folders"))
    ancestors = posexplode(
        transform(depths, lambda depth: folder_key(F.slice("folders", 1, depth)))
    )
    hierarchy = files.select("repository", "folder", "folders").distinct()
    hierarchy = hierarchy.select("folder", ancestors.alias("depth", "ancestor"))
    nearest = (
        hierarchy.join(licenses, "ancestor")
        .groupBy("folder")
        .agg(max_by("declared", "depth").alias("nearest"))
    )
    return files.join(scratch.pin(nearest), "folder", "left")
