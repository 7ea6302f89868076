"""Per-file licence detection across many repositories, using only built-in DataFrame functions.

Each file's passages are compared with licence templates by TF-IDF cosine similarity, computed with a
join on terms. A file without its own notice inherits from the licence file in its nearest ancestor
folder, resolved with a join on folder paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from drivelake.llm.documents import digest, let, once, left_join_fields
from drivelake.llm.joins import KeySummary
from drivelake.operators.lookup import Lookup
from drivelake.session import as_scratch_table, run_with_metrics

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

UNKNOWN_LICENSE = "unknown"

# Matches an explicit licence declaration, whether or not there is a template for that licence.
_LICENSE_MENTION_PATTERN = (
    r"SPDX-License-Identifier: *\w"
    r"|(?i:licen[cs]ed|released|distributed) under (?:the terms of )?the (?:[A-Z\d][\w.-]* ){1,6}[Ll]icen[cs]e"
)
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_LINE_OR_SENTENCE_END_PATTERN = r"\n|[.;] +(?=\p{Lu})"
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_ROUNDING_TOLERANCE = 1e-6
_PAIRS_PER_TASK = 500_000
_PASSAGE_KEY = ("digest", "in_license_file")


def _file_key() -> Column:
    """Build a file key from the repository, normalized path and a text hash that distinguishes versions."""
    path = array_join(array_remove(array_remove(split("path", "/"), ""), "."), "/")
    return struct(
        col("repo").cast("string").alias("repo"),
        path.alias("path"),
        F.hash("text").alias("version"),
    )


def _terms() -> Column:
    return regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)


def _append_adjacent_pairs(paragraphs: Column) -> Column:
    pairs = transform(
        paragraphs, lambda text, i: concat_ws("\n\n", text, get(paragraphs, i + 1))
    )
    return concat(paragraphs, pairs)


def _split_into_passages(files: DataFrame) -> DataFrame:
    """Split each file into lines, sentences, paragraphs and adjacent paragraph pairs, plus its full text.

    The pairs keep a disclaimer shared by several licences together with the clause that distinguishes them.
    """
    paragraphs = let(split("text", _PARAGRAPH_END_PATTERN), _append_adjacent_pairs)
    passages = concat(
        split("text", _LINE_OR_SENTENCE_END_PATTERN), paragraphs, array("text")
    )
    split_df = files.select(once(file=_file_key(), passages=array_distinct(passages)))
    return split_df.select("file", explode("passages").alias("text"))


def _within_reach(
    passages: DataFrame, postings: DataFrame, min_similarity: float
) -> DataFrame:
    """Prune passages whose cosine similarity provably cannot reach ``min_similarity``. Results are unaffected.

    Cosine similarity is bounded by the fraction of either vector's norm that lies on their shared terms.
    A passage must therefore pass three filters:

    - Prefix: it contains one of a template's prefix terms (the rarest terms, up to the point where the
      remaining weight cannot reach the threshold).
    - Length: it has at least as many terms as that template needs to reach the threshold with its
      highest-weighted terms.
    - Vocabulary: enough of its terms occur in some template. An out-of-vocabulary term has the maximum IDF,
      and an in-vocabulary term occurring n times has at most (1 + ln n)^2 <= 4n/e times that squared weight.
    """
    squared_threshold = max(min_similarity - _ROUNDING_TOLERANCE, 0) ** 2
    template_window = Window.partitionBy("template")
    cumulative_weight = F.sum((col("template_weight") / col("template_norm")) ** 2)
    vocabulary = (
        postings.withColumn(
            "is_key",
            cumulative_weight.over(
                template_window.orderBy("idf", "template_weight", "term")
            )
            >= squared_threshold,
        )
        .withColumn(
            "too_few",
            cumulative_weight.over(
                template_window.orderBy(desc("template_weight"), "term")
            )
            < squared_threshold,
        )
        .withColumn(
            "needed", when(col("is_key"), 1 + count_if("too_few").over(template_window))
        )
        .groupBy("term")
        .agg(F.min("needed"))
        .collect()
    )

    def build_in_predicate(terms: list[str]) -> str:
        return f"term IN ({', '.join(map(repr, terms))})" if terms else "false"

    # Round minimum lengths down to powers of four so that there are only a few sets of prefix terms.
    min_length_by_term = {
        term: 4 ** ((min_length.bit_length() - 1) // 2)
        for term, min_length in vocabulary
        if min_length
    }
    in_vocabulary = build_in_predicate([term for term, _ in vocabulary])
    has_prefix_term = "false"
    for length in sorted(set(min_length_by_term.values())):
        is_prefix_term = build_in_predicate(
            [
                term
                for term, min_length in min_length_by_term.items()
                if min_length <= length
            ]
        )
        has_prefix_term = f"IF(size(terms) >= {length}, exists(terms, term -> {is_prefix_term}), {has_prefix_term})"
    return (
        passages.select("*", once(terms=_terms()))
        .filter(has_prefix_term)
        .select("*", once(others=expr(f"filter(terms, term -> NOT {in_vocabulary})")))
        .filter(
            f"4 / e() * (size(terms) - size(others)) * {1 - squared_threshold} >= size(array_distinct(others)) * {squared_threshold}"
        )
        .select(passages.columns)
    )


def _compute_term_weights(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return each ``term`` of each ``text`` with its sublinear term frequency as ``weight``, without a shuffle."""
    terms = sort_array(_terms())
    run_ends = "filter(transform(terms, (term, at) -> IF(term <=> get(terms, at + 1), 0, at + 1)), stop -> stop > 0)"
    return (
        texts.select(*key_cols, once(terms=terms))
        .select(*key_cols, "terms", once(stops=expr(run_ends)))
        .select(*key_cols, "terms", "stops", posexplode("stops").alias("run", "stop"))
        .selectExpr(
            *key_cols,
            "terms[stop - 1] AS term",
            "1 + ln(stop - coalesce(get(stops, run - 1), 0)) AS weight",
        )
    )


def _l2_norm(text: Window) -> Column:
    return sqrt(F.sum(col("weight") ** 2).over(text))


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each file with a passage that matches a template.

    IDF is based on how many licences use a term, and out-of-vocabulary terms get the maximum IDF, so a
    file's result never depends on other files. Each passage is assigned its most similar template. Within a
    file, the passage matching the most template text wins, so a full licence outranks the "All rights
    reserved" above it.

    A single-term match on a longer template counts only in a licence file: elsewhere "Mit." is just a German word.
    """
    is_not_fallback = (
        "is_fallback IS NOT TRUE" if "is_fallback" in templates.columns else "true"
    )
    template_texts = (
        templates.filter("license IS NOT NULL")
        .groupBy("license", "text")
        .agg(expr(f"any({is_not_fallback}) AS is_firm"))
    )
    template_texts = template_texts.withColumn("template", xxhash64("license", "text"))
    template_terms = _compute_term_weights(
        template_texts, "license", "is_firm", "template"
    )
    distinct_counts = {
        f"{name}s": size(collect_set(name)) for name in ("license", "template")
    }
    template_terms, template_metrics = run_with_metrics(
        as_scratch_table, template_terms, **distinct_counts
    )
    doc_frequencies = Lookup(
        template_terms.groupBy("term").agg(count_distinct("license").alias("users")),
        ["term"],
    )

    def apply_idf(terms_df: DataFrame) -> DataFrame:
        idf = 1 + log(max(template_metrics["licenses"], 1) / coalesce("users", lit(1)))
        return (
            doc_frequencies.join(terms_df, "left")
            .withColumns({"weight": col("weight") * idf, "idf": idf})
            .drop("users")
        )

    template_window = Window.partitionBy("template")
    template_stats = {
        "template_norm": _l2_norm(template_window),
        "length": count("*").over(template_window),
    }
    postings = Lookup(
        apply_idf(template_terms)
        .withColumns(template_stats)
        .withColumnRenamed("weight", "template_weight"),
        ["term"],
    )
    in_license_file = col("file.path").rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)
    passages = _within_reach(passages, postings.table, min_similarity)
    passages = passages.withColumns(
        {"digest": digest(col("text")), "in_license_file": in_license_file}
    )
    passages, passage_metrics = run_with_metrics(
        as_scratch_table, passages, passages=count("*")
    )

    # Deduplicate passages so each is scored once. Partitioning by passage key avoids further shuffles while scoring.
    num_partitions = (
        passage_metrics["passages"] * template_metrics["templates"] // _PAIRS_PER_TASK
        + 1
    )
    passage_terms = apply_idf(
        _compute_term_weights(
            passages.drop("file").distinct().repartition(num_partitions, *_PASSAGE_KEY),
            *_PASSAGE_KEY,
        )
    )
    matches = (
        postings.join(
            passage_terms.withColumn(
                "weight", col("weight") / _l2_norm(Window.partitionBy(*_PASSAGE_KEY))
            )
        )
        .groupBy(
            *_PASSAGE_KEY, "template", "license", "is_firm", "template_norm", "length"
        )
        .agg(
            expr(
                "round(sum(weight * template_weight) / template_norm, 6) AS similarity"
            ),
            count("*").alias("n"),
        )
        .filter(
            expr("n > 1 OR length = 1 OR in_license_file")
            & (col("similarity") >= min_similarity)
        )
        .groupBy(*_PASSAGE_KEY)
        .agg(
            expr(
                "max((similarity, round(similarity * template_norm, 6) AS wording, license, is_firm)) AS best"
            )
        )
    )
    return (
        Lookup(matches.select(*_PASSAGE_KEY, "best.*"), _PASSAGE_KEY)
        .join(passages)
        .groupBy("file")
        .agg(expr("max(struct(is_firm, wording, similarity, license)) AS best"))
        .select("file", "best.license", "best.similarity", "best.is_firm")
    )


def _add_unknown_notices(matches: DataFrame, declaring_files: DataFrame) -> DataFrame:
    """Extend ``matches`` with the ``declaring_files`` that match no template, marked as ``UNKNOWN_LICENSE``."""
    is_matched = when(
        col("file.path").rlike(LICENSE_FILE_PATTERN), isnotnull("license")
    ).otherwise(col("is_firm"))
    is_unknown = col("states") & ~is_matched.eqNullSafe(True)
    return matches.join(declaring_files, "file", "full").select(
        "file",
        when(is_unknown, UNKNOWN_LICENSE).otherwise(col("license")).alias("license"),
        when(is_unknown, None).otherwise(col("similarity")).alias("similarity"),
        coalesce("states", "is_firm").alias("is_firm"),
    )


def _folder_key() -> Column:
    """Build a folder key from a file's repository and the components of its parent path."""
    parts = split("file.path", "/")
    return struct("file.repo", F.slice(parts, 1, size(parts) - 1).alias("parts")).alias(
        "folder"
    )


def _with_inherited_notice(folders: DataFrame, notices: DataFrame) -> DataFrame:
    """Add an ``inherited`` column with the notice of the nearest licence file in or above each ``folder``."""
    folder_notices = (
        notices.filter(col("file.path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_folder_key().alias("ancestor"))
        .agg(expr("max(struct(similarity, license, file.path)) AS notice"))
    )
    ancestors = (
        folders.selectExpr(
            "folder", "explode(sequence(0, size(folder.parts))) AS depth"
        )
        .withColumn(
            "ancestor",
            expr("struct(folder.repo, slice(folder.parts, 1, depth) AS parts)"),
        )
        .select("folder", "depth", "ancestor")
    )
    # Every folder joins to its repository root, which skews the join, so count rows per ancestor and salt hot keys.
    ancestor_counts = (
        ancestors.groupBy("ancestor").count().join(folder_notices, "ancestor")
    )
    ancestor_notices = KeySummary(ancestor_counts, "ancestor", "count").join(
        ancestors, spread_by="folder"
    )
    return folders.join(
        ancestor_notices.groupBy("folder").agg(
            max_by("notice", "depth").alias("inherited")
        ),
        "folder",
        "left",
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Detect the licence of ``files`` (``repo``, ``path``, ``text``) using ``templates`` (``license``, ``text``).

    Adds ``license``, its cosine ``similarity``, the ``evidence_path`` of the file that declares it, and ``basis``:
    ``header`` for a notice anywhere in the file, ``license_file`` for a licence file itself, ``inherited``,
    or ``none``, in which case the other three are null. Ties are broken by greatest licence name, then path.

    A licence file that matches no template, even an empty file, is ``UNKNOWN_LICENSE``, and other files inherit
    that unless another licence file in the same folder matches. A file that names a licence without matching a
    template is also ``UNKNOWN_LICENSE``. Both have a null similarity. A template marked ``is_fallback``, such as
    a bare "All rights reserved", applies only when there is no other evidence.

    A file with null or empty text can still inherit. A file with a null repository or path neither inherits nor
    propagates a licence. Duplicate rows get the same result. With no templates, no licence is identified; with no
    files, the result is empty.
    """
    declares_license = col("path").rlike(LICENSE_FILE_PATTERN) | col("text").rlike(
        _LICENSE_MENTION_PATTERN
    )
    distinct_files = as_scratch_table(
        files.groupBy(_file_key().alias("file")).agg(
            bool_or(declares_license).alias("states")
        )
    )
    matches = _find_best_matches(_split_into_passages(files), templates, min_similarity)
    notices = as_scratch_table(
        _add_unknown_notices(matches, distinct_files.filter("states"))
    )
    file_folders = distinct_files.filter(
        "file.repo IS NOT NULL AND file.path IS NOT NULL"
    ).select("file", _folder_key())
    folders = _with_inherited_notice(
        file_folders.groupBy("folder").agg(count("*").alias("files")), notices
    )
    inherited_notices = (
        KeySummary(folders, "folder", "files")
        .join(file_folders, spread_by="file")
        .select("file", "inherited")
    )

    def resolve_license(evidence: Column) -> Column:
        inherited = evidence["inherited"]
        path = evidence["file"]["path"]
        use_own_notice = evidence["is_firm"] | (
            evidence["license"].isNotNull() & inherited.isNull()
        )
        own_basis = when(path.rlike(LICENSE_FILE_PATTERN), "license_file").otherwise(
            "header"
        )
        return struct(
            *(
                when(use_own_notice, evidence[name])
                .otherwise(inherited[name])
                .alias(name)
                for name in ("license", "similarity")
            ),
            when(use_own_notice, path)
            .otherwise(inherited["path"])
            .alias("evidence_path"),
            when(use_own_notice, own_basis)
            .when(inherited.isNotNull(), "inherited")
            .otherwise("none")
            .alias("basis"),
        )

    return left_join_fields(
        files,
        _file_key(),
        notices.join(inherited_notices, "file", "full"),
        resolve_license,
    )
