"""Licence scanning with DataFrame operations only.

Notices and licence files are matched against templates by cosine similarity of sparse TF-IDF vectors.
A file without its own notice inherits from the licence file in its nearest ancestor folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TITLES,
    load_full_texts,
)
from shoptrail.llm.working import store
from shoptrail.operators.skew import get_shuffle_partitions

# SPDX value for a licence that could not be identified.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)
# A line must contain one of these keywords to count as part of a notice.
_LEGAL_WORDS = (
    r"(?i)licen[sc]|copyright|rights|public domain|permi[st]|redistribut|warrant"
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s+(?![\s\p{N}])"
# Context words (before, after) a keyword. Covers notices that start with it and notices up to a paragraph long.
_WINDOWS = ((0, 5), (4, 4), (12, 12), (36, 36))
# Passage scopes, from narrowest to widest. A context window's scope is before + after.
_SENTENCE = 16
_LINE_OR_PARAGRAPH = 100
_WHOLE_FILE = 200


def _term_weights(passages: DataFrame, key: str) -> DataFrame:
    """Return (key, term, tf) for the unigrams and bigrams of each `passage`, with log-scaled term frequencies."""
    tokens = regexp_extract_all(
        lower("passage"), lit(r"\p{N}++(?:\.\p{N}++)?|[\p{L}\p{N}]+"), 0
    )
    words = col("words")
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat(left, lit(" "), right),
    )
    terms = passages.select(key, tokens.alias("words")).select(
        key, explode(concat(words, bigrams)).alias("term")
    )
    return (
        terms.filter(col("term").isNotNull())
        .groupBy(key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of (term, idf, postings) over the L2-normalized template vectors."""
    licenses = sorted({license_id for license_id, _ in templates})
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in licenses
    ]
    rows = [
        struct(struct(lit(license_id), lit(template_no)), lit(text))
        for template_no, (license_id, text) in enumerate([*templates, *spdx_tags])
    ]
    typed_rows = array(*rows).cast(
        "array<struct<template: struct<license: string, number: int>, passage: string>>"
    )
    doc_freq = size(collect_set("template.license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return (
        _term_weights(spark.range(1).select(inline(typed_rows)).coalesce(1), "template")
        .withColumn("idf", 1 + log(len(licenses) / doc_freq))
        .withColumn(
            "unit",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "unit")).alias("postings"))
    )


def _find_closest_licenses(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return (digest, license, similarity) of the most similar template for each distinct passage."""
    index = broadcast(
        store(_template_index(passages.sparkSession, templates), "templates")
    )
    # Each passage explodes into many rows, which AQE does not account for when it coalesces partitions.
    num_partitions = get_shuffle_partitions(passages.sparkSession)
    distinct_passages = (
        passages.select("digest", "passage")
        .distinct()
        .repartition(num_partitions, "digest")
    )
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF.
    terms = _term_weights(distinct_passages, "digest").join(index, "term", "left")
    weight = col("tf") * coalesce("idf", lit(1.0))
    terms = terms.withColumn(
        "own", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("digest")))
    )
    products = terms.select("digest", "own", inline("postings")).groupBy(
        "digest", "template"
    )
    similarities = products.agg(
        F.round(F.sum(col("own") * col("unit")), 9).alias("similarity")
    )
    closest = F.max(struct("similarity", col("template.license")))
    return (
        similarities.groupBy("digest")
        .agg(closest.alias("closest"))
        .select("digest", "closest.*")
    )


def _tag_with_scope(passages: Column, scope: int) -> Column:
    return transform(
        array_distinct(passages),
        lambda passage: struct(passage.alias("passage"), lit(scope).alias("scope")),
    )


def _context_windows(words: Column) -> Column:
    """Return the context windows around each legal keyword. Nearby keywords share windows to bound the overlap."""

    def build_windows(positions: Column, before: int, after: int) -> Column:
        stride = max(before // 2, 1)
        starts = transform(
            positions, lambda pos: greatest(pos - pos % stride - before, lit(0)) + 1
        )
        windows = transform(
            array_distinct(starts),
            lambda start: F.slice(words, start, before + stride + after),
        )
        return _tag_with_scope(
            transform(windows, lambda window: array_join(window, " ")), before + after
        )

    def get_keyword_position(word: Column, pos: Column) -> Column:
        return when(
            concat_ws(" ", word, get(words, pos + 1)).rlike(
                rf"^\S*?(?:{_LEGAL_WORDS})"
            ),
            pos,
        )

    hits = array_compact(transform(words, get_keyword_position))
    return _bind_once(
        hits,
        lambda positions: concat(
            *(build_windows(positions, *bounds) for bounds in _WINDOWS)
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per array element."""
    return transform(array(value), func)[0]


def _candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the lines, paragraphs, sentences and windows with a legal keyword, plus a licence file's full text."""

    def filter_legal(segments: Column, scope: int) -> Column:
        return _tag_with_scope(
            F.filter(segments, lambda segment: segment.rlike(_LEGAL_WORDS)), scope
        )

    segments = concat(split(text, "\n"), split(text, _PARAGRAPH_BREAK))
    sentences = filter_legal(split(text, _SENTENCE_BREAK), _SENTENCE)
    passages = concat(
        filter_legal(segments, _LINE_OR_PARAGRAPH),
        sentences,
        _bind_once(split(text, r"\s+"), _context_windows),
    )
    whole_file = when(is_license_file, _tag_with_scope(array(text), _WHOLE_FILE))
    return flatten(
        array_compact(array(when(text.rlike(_LEGAL_WORDS), passages), whole_file))
    )


def _apply_full_text_matches(
    matches: DataFrame, texts: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Add full-text matches for licence files, and drop those files' passage matches for licences they only cite.

    Passage matches are kept for licences with no full text, which would otherwise be misclassified as a similar one.
    """
    is_whole_file = col("scope") == _WHOLE_FILE
    whole_files = matches.filter(is_whole_file).drop("license", "similarity")
    closest = store(
        _find_closest_licenses(whole_files, texts).filter(
            col("similarity") >= min_similarity
        ),
        "closest-texts",
    )
    full_text_matches = whole_files.join(closest, "digest")
    flagged = matches.join(
        full_text_matches.select("file", lit(True).alias("fits")).distinct(),
        "file",
        "left",
    )
    is_eligible = (
        col("fits").isNull()
        | is_whole_file
        | ~col("license").isin([license_id for license_id, _ in texts])
    )
    return flagged.filter(is_eligible).drop("fits").unionByName(full_text_matches)


def _select_best_match(matches: DataFrame, *keys: str) -> DataFrame:
    """Select the best match per key, preferring a licence grant to all-rights-reserved or unknown text.

    Scope ranks above similarity, because a sentence or window may omit the words that distinguish two licences.
    """
    is_known = col("license") != UNKNOWN
    is_grant = col("license") != ALL_RIGHTS_RESERVED
    rank = struct(
        is_known,
        is_grant,
        least("scope", lit(_LINE_OR_PARAGRAPH)),
        "similarity",
        "license",
        "path",
    )
    return matches.groupBy(*keys).agg(F.max(rank).alias("best"))


def _resolve_inherited_licenses(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """Return (folder, above), where `above` is the match of the nearest ancestor (or self) with a licence file."""
    ancestors = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    licensed_ancestors = ancestors.join(
        declared.withColumnRenamed("folder", "ancestor"), "ancestor"
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("best", "depth").alias("above")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES + TITLES,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Return (doc_id, path, license, similarity, origin, license_path) for each row of `files` (doc_id, path, text).

    `origin` is "license_file", "notice" or "inherited", and `license_path` is the file the match came
    from. The last four columns are NULL if no licence applies. A licence file that matches no template
    yields `UNKNOWN` and still blocks inheritance from parent folders. A NULL text has no notice and a
    NULL path has no folder. Rows with the same id and path share one result. Other columns are ignored.
    Each licence file is also compared in full against the full texts of the templates' licences.
    """
    path_parts = array_remove(split("path", "/"), "")
    files = files.select(
        struct("doc_id", "path").alias("file"),
        "path",
        coalesce("text", lit("")).alias("text"),
        coalesce(col("path").rlike(_LICENSE_FILE), lit(False)).alias("is_license_file"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
    )
    # An outer explode stops Spark from adding an empty-array filter, which would scan each text twice.
    passages = files.select(
        "*", inline_outer(_candidate_passages(col("text"), col("is_license_file")))
    )
    passages = (
        passages.filter(col("passage").isNotNull())
        .drop("text")
        .withColumn("digest", sha2("passage", 256))
    )
    passages = store(passages, "passages")
    closest = store(
        _find_closest_licenses(passages, templates).filter(
            col("similarity") >= min_similarity
        ),
        "closest",
    )
    matches = passages.join(closest, "digest", "left").filter(
        "license is not null or is_license_file"
    )
    if full_texts := [
        (license_id, text)
        for license_id, text in load_full_texts()
        if license_id in dict(templates)
    ]:
        matches = _apply_full_text_matches(matches, full_texts, min_similarity)
    matches = store(
        matches.drop("passage", "digest").fillna(UNKNOWN, ["license"]), "found"
    )
    declared = store(
        _select_best_match(matches.filter("is_license_file"), "folder"), "declared"
    )
    inherited = store(
        _resolve_inherited_licenses(
            files.select("folder").dropna().distinct(), declared
        ),
        "inherited",
    )
    resolved = (
        files.drop("text")
        .join(_select_best_match(matches, "file"), "file", "left")
        .join(inherited, "folder", "left")
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("best").isNotNull(), "notice")
        .when(col("above").isNotNull(), "inherited")
    )
    effective_match = coalesce("best", "above")
    return resolved.select(
        "file.doc_id",
        "path",
        effective_match["license"].alias("license"),
        effective_match["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_match["path"].alias("license_path"),
    )
