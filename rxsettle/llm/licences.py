"""Licence detection by TF-IDF cosine similarity and directory inheritance, using only built-ins.

Headers, licence files and notices anywhere in a text are compared with templates as sparse unigram
and bigram vectors. A file without its own licence inherits one from the nearest ancestor directory
that contains a licence file.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsettle.llm.frames import adaptive_lookup_join, let, text_or_empty
from rxsettle.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from rxsettle.operators.skew import salt_bucket_count
from rxsettle.session import materialize

# Assigned to a licence file that matches no template. It overrides licences in parent directories.
UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.7
# Limits the size of the broadcast template vectors.
MAX_TEMPLATE_CHARACTERS = 4 << 20

_LICENCE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying|copyright)([-_][\w.-]*|\.(md|rst|txt|lesser|lib))?$"
)
_SENTENCE_END = r"\n|(?<=[.!?])\s"
# A line without letters or digits: empty, or only comment markers.
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
# A source file's header comment: a single block, or everything before the first line of code.
_BLOCK_HEADER = r"(?s)\A\s*(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\")"
_FIRST_CODE_LINE = r"(?m)^[ \t]*+(?!#|//|--|;|%)\S"


class _PassagePrefilter(NamedTuple):
    """Prunes only passages whose squared cosine to every template is provably below ``bound``.

    ``cues`` are keywords chosen so each template's cue-free terms have a squared norm below ``bound``.
    By Cauchy-Schwarz, a passage without a cue cannot match. ``known`` is the template vocabulary.
    """

    cues: list[str]
    known: list[str]
    bound: float

    @classmethod
    def of(
        cls, templates: Sequence[tuple[str, str]], vectors: DataFrame, min_cosine: float
    ) -> _PassagePrefilter:
        # Allow for cosines being rounded to six decimal places before comparison.
        bound = max(min_cosine - 1e-6, 0) ** 2
        terms_by_template = defaultdict(list)
        cues = set()
        vocabulary = set()
        for row in vectors.select("term", F.inline("uses")).collect():
            terms_by_template[row.template].append(
                (row.term.split(" "), row.template_weight**2)
            )
            vocabulary.update(row.term.split(" "))
        for template_id, (licence, _) in enumerate(templates):
            if not (uncovered := sorted(terms_by_template[template_id])):
                raise ValueError(
                    f"a template of {licence} has no words, so it cannot match"
                )
            while uncovered := [
                (words, sq_weight)
                for words, sq_weight in uncovered
                if cues.isdisjoint(words)
            ]:
                if sum(sq_weight for _, sq_weight in uncovered) < bound:
                    break
                # Any choice of cue is correct. Prefer long words because they are rarer in prose.
                gains = Counter()
                for words, sq_weight in uncovered:
                    gains.update({word: sq_weight * len(word) for word in words})
                cues.add(max(gains, key=gains.get))
        return cls(sorted(cues), sorted(vocabulary), bound)

    def has_cue(self, words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(self.cues))

    def may_match(self, words: Column) -> Column:
        """Check that ``words`` contain a cue and few enough out-of-vocabulary (OOV) words to match.

        A term that occurs n times adds at most (1 + ln n)^2 < 1.5 n to the squared norm, and there
        are fewer in-vocabulary bigrams than in-vocabulary words. Each distinct OOV word adds at
        least 1, as does the bigram it starts, unless it is the last word.
        """
        max_known_sq_norm = 3 * F.size(
            F.filter(words, lambda word: word.isin(self.known))
        ).cast("long")
        oov_words = F.array_distinct(
            F.filter(words, lambda word: ~word.isin(self.known))
        )
        min_oov_sq_norm = 2 * F.size(oov_words) - 1
        return self.has_cue(words) & (
            max_known_sq_norm * (1 - self.bound) >= min_oov_sq_norm * self.bound
        )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, path, ``licence``, ``cosine``, ``origin`` and ``found_in`` for each file.

    ``origin`` is ``own``, ``inherited`` or ``none``, and ``found_in`` is the path of the file with
    the licence text. Paths are ``/``-separated, and the first segment is the repository. The full
    text is searched. The highest cosine is selected, with ties broken by licence and then path, but
    any licence grant in a file takes precedence over an "all rights reserved" notice.

    A null or empty text has no licence of its own. A file with a null path, or one without a
    directory, inherits nothing. Duplicate rows are preserved; empty input returns no rows.
    """
    vectors = _template_vectors(files.sparkSession, templates)
    prefilter = _PassagePrefilter.of(templates, vectors, min_cosine)
    path_parts = F.filter(F.split(path_col, "/"), lambda part: ~part.isin("", "."))
    is_licence_file = (
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENCE_FILE).eqNullSafe(True)
    )
    passages_df = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            F.col(id_col).alias("id"),
            F.col(path_col).alias("path"),
            F.regexp_replace(F.array_join(path_parts, "/"), r"(^|/)[^/]*\z", "").alias(
                "directory"
            ),
            is_licence_file.alias("is_licence_file"),
            _extract_passages(
                text_or_empty(text_col), is_licence_file, prefilter
            ).alias("passages"),
        )
    )
    matches = _best_matches(passages_df, vectors, min_cosine)
    fallback_licence = F.when(F.col("is_licence_file"), UNRECOGNISED)
    direct_df = adaptive_lookup_join(
        passages_df.drop("passages"), matches, ["file"], ["file"]
    )
    direct_df = direct_df.withColumn("licence", F.coalesce("licence", fallback_licence))
    match_struct = F.struct("licence", "cosine", F.col("path").alias("found_in"))
    direct_df = direct_df.withColumn(
        "own", F.when(F.isnotnull("licence"), match_struct)
    )

    resolved_df = adaptive_lookup_join(
        direct_df, _resolve_inherited_licences(direct_df), ["directory"], ["file"]
    )
    origin = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    effective_match = F.coalesce("own", "inherited")
    return resolved_df.select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        effective_match["licence"].alias("licence"),
        effective_match["cosine"].alias("cosine"),
        origin.otherwise("none").alias("origin"),
        effective_match["found_in"].alias("found_in"),
    )


def _extract_passages(
    text: Column, is_licence_file: Column, prefilter: _PassagePrefilter
) -> Column:
    """Extract candidate passages: whole licence files, headers, paragraphs and sentences."""
    unfiltered_passages = F.array(
        F.when(is_licence_file, text).otherwise(""),
        F.regexp_extract(text, _BLOCK_HEADER, 1),
        F.split(text, _FIRST_CODE_LINE, 2)[0],
    )
    segments = F.array_distinct(
        F.concat(F.split(text, _BLANK_LINE), F.split(text, _SENTENCE_END))
    )
    candidates = F.filter(
        segments, lambda segment: let(_tokenize(segment), prefilter.may_match)
    )
    candidates = F.when(prefilter.has_cue(_tokenize(text)), candidates).otherwise(
        F.array()
    )
    return F.array_remove(F.array_union(unfiltered_passages, candidates), "")


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, keeping version numbers intact."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"\d+\.\d+|\d+|\p{L}+"), 0)


def _extract_terms(text: Column) -> Column:
    """Return the word unigrams and bigrams of a text."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return let(_tokenize(text), append_bigrams)


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per ``term`` with its ``idf`` and its L2-normalized weight in each template.

    Document frequency is counted per licence, so a licence with many templates counts once. IDF is
    scaled to 1 for a term that only one licence uses.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    licences = F.lit([licence for licence, _ in templates])
    texts = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit([text for _, text in templates])).alias("template", "text")
    )
    term_counts = (
        texts.select("template", F.explode(_extract_terms(F.col("text"))).alias("term"))
        .groupBy(
            "template", F.get(licences, F.col("template")).alias("licence"), "term"
        )
        .count()
    )
    num_licences = len({licence for licence, _ in templates})
    doc_freq = F.size(F.collect_set("licence").over(Window.partitionBy("term")))
    weighted = term_counts.withColumn(
        "idf", F.log1p(num_licences / doc_freq) / F.log1p(F.lit(num_licences))
    )
    weighted = _with_unit_weights(weighted, "template")
    postings = F.collect_list(
        F.struct("template", "licence", F.col("weight").alias("template_weight"))
    )
    return weighted.groupBy("term", "idf").agg(postings.alias("uses"))


def _with_unit_weights(term_counts: DataFrame, *partition_cols: str) -> DataFrame:
    tf_idf = (1 + F.log("count")) * F.col("idf")
    l2_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(*partition_cols)))
    return term_counts.withColumn("weight", tf_idf / l2_norm)


def _best_matches(files: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the best ``licence`` and ``cosine`` per matching ``file``, using a single shuffle."""
    # Passages explode into terms after the shuffle, so AQE must not coalesce partitions by size.
    term_counts = (
        files.filter(F.size("passages") > 0)
        .repartition(salt_bucket_count(files.sparkSession), "file")
        .select("file", F.posexplode("passages").alias("passage", "text"))
        .select(
            "file", "passage", F.explode(_extract_terms(F.col("text"))).alias("term")
        )
        .groupBy("file", "passage", "term")
        .count()
        .join(F.broadcast(vectors), "term", "left")
        .fillna(1.0, "idf")
    )
    similarities = (
        _with_unit_weights(term_counts, "file", "passage")
        .select("file", "passage", "weight", F.inline("uses"))
        .groupBy("file", "passage", "template", "licence")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
                "cosine"
            )
        )
        .filter(F.col("cosine") >= min_cosine)
    )
    best_match = F.min_by(F.struct("licence", "cosine"), _match_sort_key())
    return (
        similarities.groupBy("file")
        .agg(best_match.alias("best"))
        .select("file", "best.*")
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Return the ``inherited`` match for each ``directory`` with a licence file in or above it."""
    files_with_dir = files.filter("directory <> ''")
    licences = files_with_dir.filter("is_licence_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    licences = licences.agg(
        F.min_by("own", F.struct(_match_sort_key(), "path")).alias("inherited")
    )
    ancestors = (
        files_with_dir.select("directory")
        .distinct()
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.size(F.split("directory", "/"))))
        )
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    candidates = adaptive_lookup_join(
        ancestors, licences, ["ancestor"], ["directory"], "inner"
    )
    return candidates.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )


def _match_sort_key() -> Column:
    """Return a sort key that orders the highest-priority match first."""
    licence = F.col("licence")
    return F.struct(
        licence == UNRECOGNISED,
        licence == ALL_RIGHTS_RESERVED,
        -F.col("cosine"),
        licence,
    )
