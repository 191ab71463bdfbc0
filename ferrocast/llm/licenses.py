"""Licence detection by sparse TF-IDF cosine similarity to templates, with inheritance from ancestor directories."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    split,
    sqrt,
    struct,
    transform,
    udf,
    when,
    xxhash64,
    zip_with,
)

from ferrocast.llm.broadcasts import broadcast_model
from ferrocast.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED,
    standard_templates,
)
from ferrocast.llm.license_windows import TemplateWindows
from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage

# Keywords that mark a sentence or line as a candidate licence notice.
NOTICE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|distribut|warrant|public domain|cc[ -]by|commons"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_SENTENCE_BOUNDARY_PATTERN = r"[\r\n]+|(?<=[.!?]) +(?=\p{Lu})"
# Matches words and version numbers. "the" is a stop word because notices use it inconsistently.
_TERM_PATTERN = r"(?<!\p{L})(?!the\b)\p{L}+|\d+(?:\.\d+)?"
# Keyword matches at most this many sentences apart belong to the same notice.
_NOTICE_GAP = 6
# Match extents, from strongest to weakest evidence.
_WHOLE_FILE, _PASSAGE, _WINDOW = range(3)


def _with_passages(files_df: DataFrame, keyword_pattern: str) -> DataFrame:
    """Add the candidate ``passages`` to match against templates.

    Candidates are each keyword sentence (alone and with the next sentence), each span of nearby keyword
    sentences, and the full text of licence files.
    """
    sentences = col("units")
    keyword_positions = col("cued")

    def join_sentences(first: Column, last: Column) -> Column:
        return array_join(F.slice(sentences, first + 1, last - first + 1), " ")

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            keyword_positions,
            lambda pos, i: coalesce(
                F.abs(get(keyword_positions, i + step) - pos) > _NOTICE_GAP, lit(True)
            ),
        )

    candidates = concat(
        transform(keyword_positions, lambda pos: join_sentences(pos, pos)),
        transform(keyword_positions, lambda pos: join_sentences(pos, pos + 1)),
        zip_with(find_span_boundaries(-1), find_span_boundaries(1), join_sentences),
        array_compact(array(when(col("is_license_file"), col("text")))),
    )
    return (
        files_df.withColumn(
            "units",
            when(
                col("text").rlike(keyword_pattern),
                split("text", _SENTENCE_BOUNDARY_PATTERN),
            ),
        )
        .withColumn(
            "cued",
            array_compact(
                transform(
                    sentences, lambda text, pos: when(text.rlike(keyword_pattern), pos)
                )
            ),
        )
        .withColumn("passages", array_distinct(candidates))
        .withColumn("whole_file", when(col("is_license_file"), sha1("text")))
        .drop("text", "units", "cued")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)


def _term_frequencies(texts_df: DataFrame) -> DataFrame:
    """Return one row per text and ``term`` (unigram or bigram) with its sublinear term frequency ``tf``."""
    key_cols = [name for name in texts_df.columns if name != "text"]
    words_df = texts_df.select(*key_cols, _words().alias("words"))
    bigrams = array_compact(
        transform(
            "words", lambda word, pos: concat(word, lit(" "), get("words", pos + 1))
        )
    )
    terms_df = words_df.select(
        *key_cols, explode(concat("words", bigrams)).alias("term")
    )
    return terms_df.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the templates' L2-normalized TF-IDF vectors as postings (term, idf, template, license, n_words, weight)."""
    license_ids, texts = zip(*templates)
    templates_df = spark.createDataFrame(
        pa.table({"template": range(len(texts)), "license": license_ids, "text": texts})
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    word_counts_df = templates_df.coalesce(1).withColumn("n_words", size(_words()))
    tfidf_df = (
        _term_frequencies(word_counts_df)
        .withColumn("idf", idf)
        .withColumn("weight", weight / norm)
    )
    return stage(tfidf_df.drop("tf"))


def _match_sort_key() -> Column:
    """Return a sort key that ranks licence grants first, then by extent, descending similarity and licence name."""
    return struct(
        col("license") == ALL_RIGHTS_RESERVED, "extent", -col("similarity"), "license"
    )


def _best_match() -> Column:
    return min_by(struct("license", "similarity", "extent"), _match_sort_key()).alias(
        "match"
    )


def _match_windows(candidates_df: DataFrame, matcher: TemplateWindows) -> DataFrame:
    """Score each candidate (passage, text, templates) against its templates using a sliding window.

    Returns one row (passage, license, similarity, extent) per candidate and template.
    """
    matcher_broadcast = broadcast_model(candidates_df.sparkSession, matcher)

    @udf("array<struct<license:string,similarity:double>>", useArrow=False)
    def score_templates(
        words: list[str], templates: list[tuple[int, str]]
    ) -> list[tuple[str, float]]:
        return [
            (license_id, matcher_broadcast.value.best_cosine(words, template_id))
            for template_id, license_id in templates
        ]

    return candidates_df.select(
        "passage",
        inline(score_templates(_words(), "templates")),
        lit(_WINDOW).alias("extent"),
    )


def _match_passages(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best full or partial match (passage, license, similarity, extent), if any, per (passage, text) row."""
    postings_df = _template_vectors(passages_df.sparkSession, templates)
    unseen_idf = 1 + math.log(1 + len(templates))
    vectors_df = (
        _term_frequencies(passages_df)
        .join(broadcast(postings_df.select("term", "idf").distinct()), "term", "left")
        .select(
            "passage",
            "term",
            (col("tf") * coalesce("idf", lit(unseen_idf))).alias("own"),
        )
        .withColumn(
            "own",
            col("own")
            / sqrt(F.sum(col("own") ** 2).over(Window.partitionBy("passage"))),
        )
    )
    # The template vector's norm over the shared terms is an upper bound on the cosine of any window in the passage.
    upper_bound = F.round(sqrt(F.sum(col("weight") * col("weight"))), 9)
    similarities_df = stage(
        vectors_df.join(broadcast(postings_df), "term")
        .groupBy("passage", "template", "license")
        .agg(
            F.round(F.sum(col("own") * col("weight")), 9).alias("similarity"),
            upper_bound.alias("reach"),
        )
        .where(col("reach") >= threshold)
    )
    full_matches_df = similarities_df.where(col("similarity") >= threshold).withColumn(
        "extent", lit(_PASSAGE)
    )
    is_grant = (col("similarity") >= threshold) & (
        col("license") != ALL_RIGHTS_RESERVED
    )
    unresolved_df = (
        similarities_df.groupBy("passage")
        .agg(
            collect_list(struct("template", "license")).alias("templates"),
            bool_or(is_grant).alias("grants"),
        )
        .where("NOT grants")
    )
    matcher = TemplateWindows.from_postings(postings_df, unseen_idf)
    window_matches_df = _match_windows(
        passages_df.join(unresolved_df, "passage"), matcher
    ).where(col("similarity") >= threshold)
    matches_df = full_matches_df.select(window_matches_df.columns).union(
        window_matches_df
    )
    return matches_df.groupBy("passage").agg(_best_match()).select("passage", "match.*")


def _nearest_license_files(files_df: DataFrame) -> DataFrame:
    """Return (repo, directory, inherited) with the best licence file in the directory or nearest ancestor that has one."""
    unrecognised_last = struct(isnull("license"), _match_sort_key(), "path")
    license_info = struct(
        coalesce("license", lit(UNRECOGNISED)).alias("license"), "similarity", "path"
    )
    dir_licenses_df = (
        files_df.where("is_license_file")
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(
            F.min(struct(unrecognised_last, license_info.alias("stated")))[
                "stated"
            ].alias("stated")
        )
    )
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directories_df = (
        files_df.where(isnotnull("directory")).select("repo", "directory").distinct()
    )
    ancestors_df = directories_df.withColumn("ancestor", explode(ancestors))
    candidates_df = skew_aware_join(
        ancestors_df, dir_licenses_df, ["repo", "ancestor"], nulls_match=True
    )
    return candidates_df.groupBy("repo", "directory").agg(
        max_by("stated", size("ancestor")).alias("inherited")
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.6,
    keyword_pattern: str = NOTICE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the licence of each file in ``files_df`` (doc_id, repo, path, text).

    Candidate notices are extracted from the full text, deduplicated and scored against the broadcast
    ``templates`` (license, text). For licence files, a whole-file match takes precedence over line matches.
    Passages that do not match a licence grant in full are rescored with a template-length sliding window,
    so surrounding words cannot dilute the similarity. A file whose best cosine similarity is below
    ``threshold`` inherits from the licence file in its nearest ancestor directory within the same repo.
    An unmatched licence file is reported as 'NOASSERTION' and overrides those in parent directories.

    Returns doc_id, repo, path, license, origin ('license_file', 'notice' or 'inherited'), similarity and
    license_path; the last four are null if no licence applies. A licence grant takes precedence over
    "all rights reserved", and ties are broken by licence name. Files with null or empty text can only
    inherit a licence, and files with a null path can only match their own notice. Null repos are grouped
    as one repo. Duplicate rows are preserved, and other columns are ignored.
    """
    dir_segments = array_remove(split(regexp_replace("path", "[^/]+$", ""), "/"), "")
    annotated_df = files_df.select(
        "doc_id",
        "repo",
        "path",
        "text",
        struct("doc_id", xxhash64("repo", "path", "text").alias("content")).alias(
            "file"
        ),
        array_remove(dir_segments, ".").alias("directory"),
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
    )
    scanned_df = stage(_with_passages(annotated_df, keyword_pattern))
    exploded_df = scanned_df.select(
        "file", "whole_file", explode("passages").alias("text")
    )
    passages_df = exploded_df.withColumn("passage", sha1("text"))
    unique_passages_df = passages_df.groupBy("passage").agg(
        F.first("text").alias("text")
    )
    matches_df = _match_passages(
        unique_passages_df, templates or standard_templates(), threshold
    )
    extent = when(col("passage") == col("whole_file"), _WHOLE_FILE).otherwise(
        col("extent")
    )
    file_matches_df = skew_aware_join(
        passages_df.drop("text"), matches_df, ["passage"]
    ).withColumn("extent", extent)
    best_matches_df = (
        file_matches_df.groupBy("file").agg(_best_match()).select("file", "match.*")
    )
    declared_df = stage(
        skew_aware_join(
            scanned_df.drop("passages", "whole_file"), best_matches_df, ["file"], "left"
        ).drop("file")
    )

    resolved_df = skew_aware_join(
        declared_df,
        _nearest_license_files(declared_df),
        ["repo", "directory"],
        "left",
        nulls_match=True,
    )
    declared_license = struct(
        coalesce("license", lit(UNRECOGNISED)).alias("license"), "similarity", "path"
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("license"), "notice")
        .when(isnotnull("inherited"), "inherited")
    )
    effective_license = when(origin != "inherited", declared_license).otherwise(
        col("inherited")
    )
    return resolved_df.select(
        "doc_id",
        "repo",
        "path",
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["similarity"].alias("similarity"),
        effective_license["path"].alias("license_path"),
    )
