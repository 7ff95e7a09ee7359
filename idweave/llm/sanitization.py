"""Removing what identifies people, and the words from which it could be inferred (Sánchez and Batet, 2016).

Blanking a mail address protects nobody if the rare name beside it appears with no other address. The information
in an entity c is IC(c) = -log p(c), and a term t gives away PMI(c; t) = log(p(c, t) / (p(c) p(t))) of it. Their
ratio is the term's disclosure: 0 if it says nothing about the entity and 1 if it never occurs without it.
The probabilities are shares of all documents of the corpus itself. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    ltrim,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.llm.corpus import to_valid_utf8
from idweave.llm.identifiers import DETECTORS, Detector, identifier_spans
from idweave.llm.spans import (
    running_max_end,
    let,
    match_spans,
    replace_spans,
    with_slicer,
)
from idweave.operators.lookup import lookup
from idweave.runtime import broadcast_if_small, checkpoint, fits_broadcast

REMOVED = "[REMOVED]"
TERM_KIND = "term"

_WORD = r"[\p{L}\p{M}\p{N}]++"
_CAPITALIZED = r"^\p{Lu}\p{M}*+\p{Ll}"

# Put before a term that is revealing only where it is written as a name.
NAME_MARK = "^"

# A term is common if it makes up more than one in this many of all uses of terms, so fewer than this many are.
_MAX_COMMON_TERMS = 1_000_000


def first_letters(word: Column) -> Column:
    """A broader term that needs no taxonomy: ``smithson`` becomes ``smi*``. Short words have none."""
    return when(length(word) > 3, concat(substring(word, 1, 3), lit("*")))


@dataclass(frozen=True)
class Policy:
    """What is protected and how strictly.

    A term occurs with an entity if it stands within ``window`` characters of it. It is revealing if that happens in
    at least ``min_texts`` different texts and its disclosure reaches ``max_disclosure``. A revealing word gives way
    to its ``broader`` term; if it has none, or that is revealing too, the word is removed. By default one
    text is enough, because a name that the corpus has only once, beside an address, identifies its bearer best of all.

    Disclosure falls slowly as a term turns up elsewhere: among 5,000 texts it is 0.92 for one further text and 0.8 for
    five. So low a limit for all words would cost many harmless rare ones. A word that is capitalized beside the entity
    is therefore revealing from ``max_name_disclosure`` on, but only where it is capitalized too.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.98
    max_name_disclosure: float = 0.8
    min_texts: int = 1
    window: int = 200
    broader: Callable[[Column], Column] = first_letters

    def terms(self, words: Column) -> Column:
        """The distinct terms of an array of words: each in lower case, and its broader term."""

        def with_broader(lowered: Column) -> Column:
            broader = array_compact(transform(lowered, lambda word: self.broader(word)))
            return array_union(lowered, broader)

        return let(
            transform(array_distinct(words), lambda word: lower(word)), with_broader
        )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", with_pushdown_barrier(to_valid_utf8("text")).alias("text")
    )


def find_revealing_terms(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Each revealing ``term`` of the corpus, some with the ``NAME_MARK``, and its highest ``disclosure``."""
    texts = _texts(documents)
    mentions = checkpoint(_find_mentions(texts, policy))
    in_documents = count_distinct("row").alias("n_documents"), count_distinct(
        "text_hash"
    ).alias("n_texts")
    supported = col("n_texts") >= policy.min_texts

    entities = checkpoint(
        mentions.groupBy("entity").agg(*in_documents).filter(supported)
    )
    entities = entities.selectExpr("entity", "n_documents AS n_entity")
    contexts = lookup(mentions, entities, ["entity"], counted_in="n_entity")
    names = transform(
        F.filter("context", lambda word: word.rlike(_CAPITALIZED)),
        lambda word: lower(word),
    )
    beside = contexts.withColumn("names", with_pushdown_barrier(names))
    beside = beside.withColumn("term", explode(policy.terms(col("context"))))
    is_name = expr("bool_or(array_contains(names, term)) AS is_name")
    together = (
        beside.groupBy("entity", "n_entity", "term")
        .agg(*in_documents, is_name)
        .filter(supported)
    )

    anywhere = (
        texts.select(explode(policy.terms(_words(col("text")))).alias("term"))
        .groupBy("term")
        .count()
    )
    information = log(documents.count() / col("n_entity"))
    disclosure = try_divide(
        information + log(col("n_documents") / col("count")), information
    )
    measured = lookup(checkpoint(together), anywhere, ["term"]).withColumn(
        "disclosure", disclosure
    )
    everywhere = col("disclosure") >= policy.max_disclosure
    revealing = measured.filter(
        everywhere
        | (col("is_name") & (col("disclosure") >= policy.max_name_disclosure))
    )
    highest = revealing.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    return highest.withColumn(
        "term", concat(when(everywhere, "").otherwise(NAME_MARK), "term")
    )


def _find_mentions(texts: DataFrame, policy: Policy) -> DataFrame:
    """For each mention of an entity: its document's ``row`` and ``text_hash``, the ``entity`` and its ``context``."""

    def mention(cut: Callable[[Column, Column], Column], span: Column) -> Column:
        start = span["start"] - policy.window - 1
        end = span["end"] + policy.window + 1
        # A letter at each end joins any word that the window cuts through, and is dropped together with it.
        words = _words(concat(lit("x"), cut(start + 1, end + 1), lit("x")))
        context = let(
            words, lambda padded: F.slice(padded, 2, greatest(size(padded) - 2, lit(0)))
        )
        return struct(
            xxhash64(span["kind"], span["identity"]).alias("entity"),
            context.alias("context"),
        )

    found = texts.withColumn(
        "spans", with_pushdown_barrier(identifier_spans(col("text"), policy.detectors))
    )
    found = found.filter(size("spans") > 0).withColumns(
        {"row": monotonically_increasing_id(), "text_hash": xxhash64("text")}
    )
    # The spaces keep the text's own first and last word whole; they shift every cut by one.
    spaced = concat(lit(" "), "text", lit(" "))
    mentions = with_slicer(
        spaced, lambda cut: transform("spans", lambda span: mention(cut, span))
    )
    return found.select("row", "text_hash", inline(mentions))


def sanitize(
    documents: DataFrame, policy: Policy = Policy(), revealing: DataFrame | None = None
) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: ``doc_id``, its ``spans`` and the ``sanitized`` text.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``, and come by start and then in the detectors' order.
    Every identifier has one. A revealing word has one of kind ``term``, in whatever document it stands, unless an
    identifier covers it. ``revealing`` defaults to the ``revealing_terms`` of these same documents.

    Whole texts are searched, however long, and null counts as empty. Rows with null or repeated ids are each counted
    and reported, but copies of a text count once towards ``min_texts``. Other columns are ignored, and an empty
    table gives no rows.
    """
    revealing = (
        find_revealing_terms(documents, policy) if revealing is None else revealing
    )
    unmarked = xxhash64(ltrim("term", lit(NAME_MARK))).alias("term_hash")
    revealing = checkpoint(
        revealing.select(unmarked, xxhash64("term").alias("marked_hash"))
    )
    # Should two keys collide, a text is merely searched for terms that it does not have.
    texts = _texts(documents).withColumn("key", xxhash64("doc_id", "text"))

    terms = texts.select(
        "key", explode(policy.terms(_words(col("text")))).alias("term")
    )
    present = _join_revealing_terms(
        terms.select("key", xxhash64("term").alias("term_hash")), revealing
    )
    hits = checkpoint(
        present.groupBy("key").agg(collect_set("marked_hash").alias("revealing"))
    )
    n_hits = hits.select(F.sum(size("revealing"))).first()[0] or 0

    marked = texts.join(broadcast_if_small(hits, n_hits), "key", "left")
    marked = marked.withColumn(
        "spans",
        with_pushdown_barrier(_redaction_spans(col("text"), col("revealing"), policy)),
    )
    return marked.select(
        "doc_id", "spans", replace_spans(col("text"), col("spans")).alias("sanitized")
    )


def _join_revealing_terms(uses: DataFrame, revealing: DataFrame) -> DataFrame:
    """The rows of ``uses`` joined to those of ``revealing`` by ``term_hash``.

    The revealing terms grow with the corpus. Once they are too many to broadcast, the common harmless terms are
    broadcast instead: they are most of the uses and the hottest keys, and are dropped before the shuffle.
    """
    if fits_broadcast(revealing.count()):
        return uses.join(broadcast(revealing), "term_hash")
    counts = checkpoint(uses.groupBy("term_hash").count())
    common = counts.filter(
        col("count")
        > (counts.select(F.sum("count")).first()[0] or 0) / _MAX_COMMON_TERMS
    )
    harmless = common.join(revealing, "term_hash", "left_anti").select("term_hash")
    unsettled = uses.join(broadcast(harmless), "term_hash", "left_anti")
    return lookup(
        unsettled,
        counts.join(revealing, "term_hash"),
        ["term_hash"],
        counted_in="count",
    )


def _redaction_spans(text: Column, revealing: Column, policy: Policy) -> Column:
    """The spans of a text's identifiers and of its words whose terms' hashes are among ``revealing``."""

    def span(place: Column, rank: Column, kind: Column, replacement: Column) -> Column:
        start = place["start"].alias("start")
        end = place["end"].alias("end")
        return struct(
            start,
            rank.alias("rank"),
            end,
            kind.alias("kind"),
            replacement.alias("replacement"),
        )

    def identifier(find: Column) -> Column:
        return span(
            find,
            find["rank"],
            find["kind"],
            concat(lit("["), upper(find["kind"]), lit("]")),
        )

    def term(match: Column) -> Column:
        word = lower(match["value"])
        broader = policy.broader(word)
        as_broader, as_word, as_name = (
            array_contains(revealing, xxhash64(one))
            for one in (broader, word, concat(lit(NAME_MARK), word))
        )
        replacement = when(as_broader, REMOVED).when(
            as_word | (as_name & match["value"].rlike(_CAPITALIZED)),
            coalesce(broader, lit(REMOVED)),
        )
        return span(match, lit(len(policy.detectors)), lit(TERM_KIND), replacement)

    def without_covered_terms(spans: Column) -> Column:
        def needed(covered: Column) -> Column:
            return F.filter(
                spans,
                lambda one, i: (one["kind"] != TERM_KIND)
                | (one["end"] > get(covered, i)),
            )

        return let(running_max_end(spans), needed)

    terms = F.filter(
        transform(match_spans(text, _WORD), term),
        lambda one: one["replacement"].isNotNull(),
    )
    identifiers = transform(identifier_spans(text, policy.detectors), identifier)
    together = sort_array(
        concat(identifiers, when(revealing.isNotNull(), terms).otherwise(array()))
    )
    return transform(
        let(together, without_covered_terms), lambda one: one.dropFields("rank")
    )
