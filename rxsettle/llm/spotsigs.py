"""SpotSigs document fingerprints, in built-in functions only.

Common words are frequent in prose and rare in menus and adverts. So each of them anchors one
signature: itself and the chain of content words that follows it. Two texts are as alike as the
Jaccard similarity of their sets of signatures (Theobald, Siddharth and Paepcke, 2008).

Texts are read whole. A text with hardly any common word, such as a table, is anchored at every
word. One that is null or has no word has the empty set, which is wholly like itself and unlike
any other. Reports have a row for every input row, repeated or not, and none for an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.llm.frames import adaptive_lookup_join, document_key, let, text_or_empty
from rxsettle.operators.graph import connected_components
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.session import materialize

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the is are was were be been has have had do does did can will
    of to in on at by for from with as and that this it
    der die das den dem des ein eine ist sind war hat wird von zu mit im für auf als und nicht sich
    le la les un une du est sont ont de en pour dans par au sur avec et que qui pas
    el los las una lo es son fue del al por con para y se su no
    """.split())
# Members of a bucket that one task compares a probe with.
_BUCKET_PARTITION_SIZE = 1_000
# Guards the pruning bounds against rounding; the exact check follows.
_EPSILON = 1e-9
# A set in a bucket. ``tail`` counts its signatures from the bucket's on, rarest first.
_BUCKET_ENTRY_EXPR = "struct(node, size, tail)"


def jaccard(left: Column, right: Column, floor: float = 0.0) -> Column:
    """The similarity of two sets. Those whose sizes alone put it below ``floor`` get 0 unseen."""

    def compare(pair: Column) -> Column:
        sizes = F.size(pair[0]), F.size(pair[1])
        shared = F.size(F.array_intersect(pair[0], pair[1]))
        return (
            F.when(F.greatest(*sizes) == 0, 1.0)
            .when(F.least(*sizes) < (floor - _EPSILON) * F.greatest(*sizes), 0.0)
            .otherwise(let(shared, lambda count: count / (sizes[0] + sizes[1] - count)))
        )

    return let(F.array(left, right), compare)


def signatures_to_hex(signatures: Column) -> Column:
    """A set of signatures as hexadecimal numbers between spaces."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


@dataclass(frozen=True)
class SpotSigs:
    """A chain takes ``chain_length`` content words, each ``spot_distance`` after the one before."""

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column) -> Column:
        """The sorted set of the 64-bit hashes of a text's signatures."""
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(
            F.array_distinct(let(F.coalesce(words, F.array()), self._chains))
        )

    def fingerprints(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Report on every row: its id and its ``signatures``."""
        return docs.select(id_col, self.signatures(F.col(text_col)).alias("signatures"))

    def compare(self, docs: DataFrame, text_col: str, *other_cols: str) -> DataFrame:
        """Compare one text of each row with others beside it, such as its earlier versions.

        Adds, or replaces, ``<column>_signatures`` for all and ``<column>_likeness`` for the others.
        """
        sets = {name: f"{name}_signatures" for name in (text_col, *other_cols)}
        signed = docs.withColumns(
            {sets[name]: self.signatures(F.col(name)) for name in sets}
        )
        own = F.col(sets[text_col])
        return signed.withColumns(
            {f"{name}_likeness": jaccard(own, F.col(sets[name])) for name in other_cols}
        )

    def near_duplicates(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Report on every row: its id and ``class_id``, the least id that its links reach.

        Texts link at a similarity of ``threshold`` or more. No link is missed, yet the members of a
        large group of near copies are not all compared with one another: each is first compared
        with the leaders of its buckets, and then only with what that left in other classes.
        """
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        signatures = self.signatures(text_or_empty(text_col)).alias("signatures")
        rows = materialize(
            docs.select(document_key(id_col, text_col).alias("key"), signatures)
        )
        rows = rows.withColumn("node", F.md5(signatures_to_hex(F.col("signatures"))))
        sets = materialize(rows.select("node", "signatures").dropDuplicates(["node"]))
        entries = materialize(_bucket_entries(sets, threshold))

        leaders = entries.groupBy("bucket").agg(
            F.min(F.expr(_BUCKET_ENTRY_EXPR)).alias("b")
        )
        led = adaptive_lookup_join(entries, leaders, ["bucket"], ["node"]).selectExpr(
            f"{_BUCKET_ENTRY_EXPR} AS a", "b"
        )
        links = materialize(_verify_pairs(led, sets, threshold))
        rest = _cross_component_pairs(_with_component_labels(entries, links, "bucket"))
        links = links.union(_verify_pairs(rest, sets, threshold))
        members = _with_component_labels(rows.drop("signatures"), links, "key")

        names = members.groupBy("label").agg(F.min("key.id").alias("class_id"))
        named = adaptive_lookup_join(members, names, ["label"], ["key"])
        return named.select(F.col("key.id").alias(id_col), "class_id")

    def _chains(self, words: Column) -> Column:
        def is_anchor(word: Column) -> Column:
            return word.isin(list(self.anchors))

        def chain(anchor: Column, following: Column, first: Column) -> Column:
            steps = range(1, self.chain_length + 1)
            spots = (
                F.get(following, first + (step * self.spot_distance - 1))
                for step in steps
            )
            return F.xxhash64(anchor, *spots)

        def from_anchors(parts: Column) -> Column:
            # Of the words before anchor number n, n are anchors and the rest are content.
            places = parts["places"]
            content = parts["content"]
            is_prose = (50 * F.size(places) >= F.size(words)) & (F.size(content) > 0)
            spots = F.transform(
                places, lambda at, n: chain(F.get(words, at), content, at - n)
            )
            everywhere = F.transform(words, lambda word, at: chain(word, words, at + 1))
            return F.when(is_prose, spots).otherwise(everywhere)

        places = F.transform(
            words, lambda word, at: F.when(is_anchor(word), at).otherwise(-1)
        )
        content = F.filter(words, lambda word: ~is_anchor(word))
        parts = F.struct(
            F.array_remove(places, -1).alias("places"), content.alias("content")
        )
        return let(parts, from_anchors)


def _bucket_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Puts each ``node`` in buckets such that any two that are alike enough share one.

    Sets are partitioned by length, in ranges so wide that a match lies in the same or the next.
    Within those, matches share one of their rarest few signatures, so only those are indexed.
    """
    postings = sets.select("node", F.explode("signatures").alias("signature"))
    repeated = postings.groupBy("signature").count().filter("count > 1")
    ranked = adaptive_lookup_join(postings, repeated, ["signature"], ["node"]).groupBy(
        "node"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))
    ranked = ranked.agg(rarest_first.alias("ranked"))

    size = F.size("ranked")
    loose = threshold - _EPSILON
    partition = F.floor(F.log(size) / -math.log(loose))
    rarest = F.slice("ranked", 1, (size - F.ceil(size * loose) + 1).cast("int"))
    return (
        ranked.select(
            "node", size.alias("size"), partition.alias("range"), F.posexplode(rarest)
        )
        .filter("col.count IS NOT NULL")
        .withColumn("range", F.explode(F.array("range", F.col("range") + 1)))
        .withColumn("bucket", F.xxhash64("range", "col.signature"))
        .selectExpr("bucket", "node", "size", "size - pos AS tail")
    )


def _with_component_labels(rows: DataFrame, links: DataFrame, row_id: str) -> DataFrame:
    """``rows`` with the ``label`` of their node's class."""
    labelled = adaptive_lookup_join(
        rows, connected_components(links), ["node"], [row_id]
    )
    return materialize(labelled.withColumn("label", F.coalesce("label", "node")))


def _cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Pairs in one bucket and two classes. Only nodes outside its largest class probe a bucket."""
    buckets = entries.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"),
        F.ceil(F.sum("count") / _BUCKET_PARTITION_SIZE).alias("parts"),
        F.count("*").alias("classes"),
    )
    mixed = adaptive_lookup_join(
        entries, buckets.filter("classes > 1"), ["bucket"], ["node"], "inner"
    )
    members = mixed.selectExpr(
        "bucket",
        "pmod(xxhash64(node), parts) AS part",
        f"{_BUCKET_ENTRY_EXPR} AS b",
        "label",
    )
    probes = mixed.filter("label <> largest").selectExpr(
        "bucket",
        "explode(sequence(0L, parts - 1)) AS part",
        f"{_BUCKET_ENTRY_EXPR} AS a",
        "label AS own",
    )
    return (
        probes.join(members, ["bucket", "part"]).filter("label <> own").select("a", "b")
    )


def _filter_candidate_pairs(meetings: DataFrame, threshold: float) -> DataFrame:
    """The distinct pairs of nodes that may be alike, from entries ``a`` and ``b`` of one bucket.

    Two sets also meet at the rarest signature that they share, and there all that they share lies
    in both tails (Xiao, Wang, Lin and Yu, 2008). So short tails rule a meeting out unseen.
    """
    needed = (threshold / (1 + threshold) - _EPSILON) * F.expr("a.size + b.size")
    may_match = F.expr("a.node <> b.node") & (F.least("a.tail", "b.tail") >= needed)
    ends = "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    return meetings.filter(may_match).selectExpr(*ends).distinct()


def _verify_pairs(meetings: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = materialize(_filter_candidate_pairs(meetings, threshold))
    for end, other in ("ab", "ba"):
        named = sets.selectExpr(f"node AS {end}", f"signatures AS of_{end}")
        pairs = salted_lookup_join(pairs, named, [end], [other], "inner")
    likeness = jaccard(F.col("of_a"), F.col("of_b"), threshold)
    return pairs.filter(likeness >= threshold).select("a", "b")
