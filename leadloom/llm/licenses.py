"""Detect the licence of every file in a tree, from its own notice or from the nearest licence file above it."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.license_templates import PROPRIETARY, TEMPLATES
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown

# The SPDX value for a licence that is present but wasn't recognised.
UNRECOGNISED = "NOASSERTION"
# A text is searched for notices if it contains one of these keywords (case-insensitive).
LICENSE_KEYWORDS = ("licen", "copyright", "rights reserved", "public domain")

_LICENSE_FILE_PATTERN = (
    r"(?i)^(licen[cs]e|copying|unlicense)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\n?)++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)*+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return `license`, `similarity`, `origin` and `license_path` for each row of (`doc_id`, `path`, `text`).

    Every line, comment block and paragraph containing one of the `LICENSE_KEYWORDS` is compared with the templates,
    regardless of its position. To find notices that span paragraphs, every window of adjacent paragraphs in such a text
    is compared too, with or without a keyword, up to the longest template's length. A file named like LICENSE or
    COPYING is also compared in full. The best match of at least `min_similarity` is the file's own licence, with origin
    `notice` or `license_file`. "All rights reserved" precedes many licences, so it is used only if nothing else
    matches. A file with no licence of its own falls back to the licence file in the nearest enclosing directory, with
    origin `inherited`. An unmatched licence file is `NOASSERTION` and still overrides those in parent directories.

    Ties are broken by licence name, and between files in a directory by file name. A null or empty text has no notice.
    A null path has no directory, and empty path components are ignored. There is one output row per input row,
    including duplicates, with nulls if no licence applies, so empty input gives no rows. Other columns are ignored.
    """
    file_passages = stage(_with_passages(files))
    unique_texts = (
        file_passages.filter(F.size("passages") > 0)
        .select("wording", "passages", "text")
        .dropDuplicates(["wording"])
    )
    matches = stage(
        _select_best_matches(
            _compute_cosine_similarities(unique_texts, templates, min_similarity)
        )
    )
    file_licenses = lookup_join(
        file_passages.drop("passages", "text"), matches, ["wording"], "left"
    ).drop("wording")
    file_licenses = stage(
        file_licenses.withColumn(
            "license",
            F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED)),
        )
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .otherwise("notice")
        .alias("origin")
    )
    declared_license = F.struct(
        "license", "similarity", origin, F.col("path").alias("license_path")
    )
    resolved_license = (
        F.when(F.col("license").isNotNull(), declared_license)
        .otherwise(F.col("inherited"))
        .alias("verdict")
    )
    joined = lookup_join(
        file_licenses,
        stage(_resolve_directory_licenses(file_licenses)),
        ["directory"],
        "left",
    )
    return joined.select("doc_id", "path", resolved_license).select(
        "doc_id", "path", "verdict.*"
    )


def _has_license_keyword(text: Column) -> Column:
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, LICENSE_KEYWORDS)),
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Return each file's path metadata, candidate `passages`, `text` (if it has a keyword) and a content digest."""
    parts = F.array_remove(F.split("path", "/"), "")
    text = F.coalesce("text", F.lit(""))
    with_path_info = files.select(
        "doc_id",
        "path",
        text.alias("text"),
        F.array_join(
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
    )
    comments = F.regexp_extract_all("text", F.lit(_COMMENT_BLOCK_PATTERN), 0)
    candidates = F.concat(
        F.split("text", "\n"), comments, F.split("text", _BLANK_LINE_PATTERN)
    )
    notices = F.when(
        F.col("has_cue"), F.filter(candidates, _has_license_keyword)
    ).otherwise(F.array())
    full_text = F.when(F.col("is_license_file"), F.array("text")).otherwise(F.array())
    with_keyword_flag = with_columns_no_pushdown(
        with_path_info, has_cue=_has_license_keyword(F.col("text"))
    )
    file_passages = with_columns_no_pushdown(
        with_keyword_flag,
        passages=F.array_union(notices, full_text),
        text=F.when(F.col("has_cue"), F.col("text")),
    )
    return file_passages.drop("has_cue").withColumn(
        "wording", F.unhex(F.sha2(F.to_json(F.struct("passages", "text")), 256))
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _build_bigrams(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )


def _split_paragraphs(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Split each `text` into paragraphs and return the `words` of each `paragraph`, without dropping any.

    A paragraph ends at a line without words, such as a bare comment marker. A header may be directly adjacent to code
    or prose, so a paragraph also ends between a line with a keyword or `vocabulary` bigram and a line with neither.
    """
    lines = texts.select(
        "wording", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    lines = with_columns_no_pushdown(lines, words=_tokenize(F.col("text")))
    is_license_like = _has_license_keyword(F.col("text")) | F.exists(
        _build_bigrams(F.col("words")), lambda bigram: bigram.isin(vocabulary)
    )
    lines = lines.filter(F.size("words") > 0).select(
        "wording", "line", "words", is_license_like.alias("familiar")
    )
    line_window = Window.partitionBy("wording").orderBy("line")
    after_gap = F.lag("line").over(line_window) != F.col("line") - 1
    lines = lines.withColumn(
        "opens", after_gap | (F.lag("familiar").over(line_window) != F.col("familiar"))
    )
    lines = lines.withColumn("paragraph", F.count_if("opens").over(line_window))
    words = F.flatten(F.sort_array(F.collect_list(F.struct("line", "words")))["words"])
    return lines.groupBy("wording", "paragraph").agg(words.alias("words"))


def _build_paragraph_windows(
    paragraphs: DataFrame, max_template_words: int
) -> DataFrame:
    """Emit each paragraph as a `passage`, alone and extended one paragraph at a time to reach `max_template_words`."""
    text_window = Window.partitionBy("wording")
    with_offsets = paragraphs.withColumn(
        "start",
        F.sum(F.size("words")).over(text_window.orderBy("paragraph")) - F.size("words"),
    )
    with_offsets = with_offsets.withColumn(
        "run",
        F.collect_list("words").over(
            text_window.orderBy("start").rangeBetween(0, max_template_words - 1)
        ),
    )
    spans = with_offsets.withColumn(
        "taken", F.explode(F.sequence(F.lit(1), F.size("run")))
    )
    spans = with_columns_no_pushdown(
        spans,
        passage=F.struct("start", "taken"),
        words=F.flatten(F.slice("run", 1, F.col("taken"))),
    )
    return spans.select("wording", "passage", "words")


def _with_terms(passages: DataFrame) -> DataFrame:
    """Replace `words` with `terms`, which holds the unigrams and bigrams."""
    return with_columns_no_pushdown(
        passages, terms=F.concat("words", _build_bigrams(F.col("words")))
    ).drop("words")


def _may_reach_similarity(min_similarity: float, vocabulary: list[str]) -> Column:
    """Return false only if `terms` can't reach `min_similarity` with any template, pruning most passages pre-shuffle.

    The cosine is at most the fraction of the vector's norm on `vocabulary` terms. In units of the highest IDF, each
    out-of-vocabulary term adds at least 1 to the squared norm, and a vocabulary term that occurs n times adds at most
    (1 + ln n)^2 < 4n / e.
    """
    shared_terms = F.filter("terms", lambda term: term.isin(vocabulary))

    def bound_meets_threshold(shared_terms: Column) -> Column:
        squared_norm_bound = 4 / math.e * F.size(shared_terms)
        return squared_norm_bound >= max(min_similarity, 0) ** 2 * (
            squared_norm_bound + F.size(F.array_except("terms", shared_terms))
        )

    return F.exists(F.array(shared_terms), bound_meets_threshold)


def _term_frequencies(passages: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the sublinear term frequency `tf`, 1 + ln(count), for each `term` in a passage's `terms`."""
    terms = passages.select(*key_columns, F.explode("terms").alias("term"))
    return terms.groupBy(*key_columns, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _idf(num_licenses: int, doc_frequency: Column) -> Column:
    return 1 + F.log((1 + num_licenses) / (1 + doc_frequency))


def _tokenize_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Tokenise the templates into rows of (`license`, `template`, `words`)."""
    template_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.lit(template_id).alias("template"),
                F.lit(text).alias("text"),
            )
            for name, texts in templates.items()
            for template_id, text in enumerate(texts)
        )
    )
    texts = spark.range(1).coalesce(1).select(F.inline(template_structs))
    return with_columns_no_pushdown(texts, words=_tokenize(F.col("text"))).drop("text")


def _build_template_index(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Build an inverted index from each template `term` to its `idf` and `postings` of L2-normalised TF-IDF weights.

    IDF is computed over the licences rather than the corpus, where a popular licence would down-weight its own name.
    """
    terms = _term_frequencies(_with_terms(templates), "license", "template")
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", _idf(num_licenses, doc_frequency)).withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy("license", "template"))
    )
    postings = F.collect_list(F.struct("license", "template", "weight")).alias(
        "postings"
    )
    return stage(
        terms.withColumn("weight", F.col("weight") / norm)
        .groupBy("term", "idf")
        .agg(postings)
    )


def _build_candidate_passages(
    texts: DataFrame, vocabulary: list[str], max_template_words: int
) -> DataFrame:
    """Return the `words` of each candidate `passage` in a text: its extracted `passages` and its paragraph windows."""
    extracted = texts.select("wording", F.posexplode("passages").alias("start", "text"))
    passage_id = F.struct("start", F.lit(0).alias("taken")).alias("passage")
    extracted = extracted.select(
        "wording", passage_id, _tokenize(F.col("text")).alias("words")
    )
    return extracted.unionByName(
        _build_paragraph_windows(
            _split_paragraphs(texts, vocabulary), max_template_words
        )
    )


def _compute_cosine_similarities(
    texts: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the (passage, template) pairs with a TF-IDF cosine `similarity` of at least `min_similarity`."""
    template_words = _tokenize_templates(texts.sparkSession, templates)
    index = _build_template_index(template_words, len(templates))
    # Safe to collect: the index is no larger than the templates, which the caller already holds in memory.
    vocabulary = [row.term for row in index.select("term").collect()]
    max_template_words = max(1, *(len(row.words) for row in template_words.collect()))
    passages = _with_terms(
        _build_candidate_passages(texts, vocabulary, max_template_words)
    ).filter(_may_reach_similarity(min_similarity, vocabulary))
    terms = _term_frequencies(passages, "wording", "passage").join(
        F.broadcast(index), "term", "left"
    )
    terms = terms.withColumn(
        "value", F.col("tf") * F.coalesce("idf", _idf(len(templates), F.lit(0)))
    )
    norm = F.sqrt(
        F.sum(F.col("value") ** 2).over(Window.partitionBy("wording", "passage"))
    )
    normalized = terms.select(
        "wording", "passage", "postings", (F.col("value") / norm).alias("value")
    )
    products = normalized.select("wording", "passage", "value", F.inline("postings"))
    # Round so that floating-point summation order doesn't affect tie-breaking.
    cosine = F.round(F.sum(F.col("value") * F.col("weight")), 9).alias("similarity")
    similarities = products.groupBy("wording", "passage", "license", "template").agg(
        cosine
    )
    return similarities.filter(F.col("similarity") >= min_similarity)


def _select_best_matches(similarities: DataFrame) -> DataFrame:
    best_match = F.min(
        F.struct(
            F.col("license") == PROPRIETARY,
            -F.col("similarity"),
            "license",
            "similarity",
        )
    )
    return (
        similarities.groupBy("wording")
        .agg(best_match.alias("best"))
        .select("wording", "best.license", "best.similarity")
    )


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's `inherited` licence from its own licence file or the nearest ancestor that has one."""
    origin = F.lit("inherited").alias("origin")
    inherited_license = F.struct(
        "license", "similarity", origin, F.col("path").alias("license_path")
    )
    best_match = F.min_by(
        inherited_license,
        F.struct(-F.coalesce("similarity", F.lit(0.0)), "path", "license"),
    )
    declared_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_match.alias("inherited"))
    )

    directories = files.select("directory").dropna().distinct()
    directories = directories.withColumn(
        "parts", F.array_remove(F.split("directory", "/"), "")
    )
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("parts")))
    )
    ancestor = F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("ancestor")
    candidates = lookup_join(
        stage(depths.select("directory", "depth", ancestor)),
        stage(declared_licenses),
        ["ancestor"],
    )
    return candidates.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )
