"""Sanitise personal data, and the terms that give it away, with built-in functions only.

The protected entities are the addresses and numbers that ``pii_patterns`` finds. Knowing that a
document is about entity c is worth IC(c) = -log p(c) bits, and a term t in it discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)) of them (Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization", 2016). The probabilities are shares of all documents.
A term that discloses too much is generalised to its first letters, or removed if those do too.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import any_of, first_match
from obsflow.llm.documents import KEY, select_keyed_texts, let
from obsflow.llm.pii_patterns import PII_PATTERNS, PiiPattern
from obsflow.llm.workspace import Workspace, materialise_table
from obsflow.operators.partitioning import join_lookup, union_by_name

TERM = PiiPattern("term", r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+")

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
# Bounds what is broadcast. With ever more wanted forms the filter passes more, but it loses none.
_FORM_BUCKETS = 1 << 20
_BLOCK_CHARS = 256


@dataclass(frozen=True)
class SanitisationPolicy:
    """A term is sanitised if it discloses ``max_disclosure`` of an entity's information or more.

    The two occur together if a document has both, however far apart. They must do so in
    ``min_texts`` different texts, since one text says nothing about a rare word. A generalisation
    keeps ``kept_letters``.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    kept_letters: int = 3


def _find_spans(texts: DataFrame, kinds: Sequence[PiiPattern]) -> DataFrame:
    """The ``kind``, ``value``, ``start`` and ``end`` of the valid matches.

    A match ends at the summed lengths of the matches and gaps up to it.
    """
    text, value = F.col("text"), F.col("value")

    def pieces(kind: PiiPattern) -> Column:
        gaps = F.when(text.contains(kind.clue), F.split(text, kind.pattern))
        zipped = F.arrays_zip(gaps.alias("gap"), kind.matches(text).alias("value"))
        return F.struct(F.lit(kind.name).alias("kind"), zipped.alias("pieces"))

    so_far = Window.partitionBy(*KEY, "kind").orderBy("index")
    end = F.sum(F.col("gap") + F.length(value)).over(so_far)
    return (
        texts.select(*KEY, F.inline(F.array(*map(pieces, kinds))))
        .select(*KEY, "kind", F.posexplode("pieces").alias("index", "piece"))
        .select(
            *KEY, "kind", "index", F.length("piece.gap").alias("gap"), "piece.value"
        )
        .filter(value.isNotNull())
        .withColumn("end", end)
        .filter(
            first_match(
                (F.col("kind") == kind.name, kind.is_valid(value)) for kind in kinds
            )
        )
        .select(
            *KEY, "kind", value, (F.col("end") - F.length(value)).alias("start"), "end"
        )
    )


def _generalise_term(term: Column, policy: SanitisationPolicy) -> Column:
    """The class of a term, or null if the term is too short to have one."""
    first_letters = F.concat(F.substring(term, 1, policy.kept_letters), F.lit("*"))
    return F.when(F.length(term) > policy.kept_letters, first_letters)


def _find_frequent_entities(
    entities: DataFrame, holders: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The documents of each ``entity`` that enough texts have for any term to be tied to it.

    Entities that stand in just the same documents are disclosed by the same terms, so one of them
    stands for all. A repeated list of addresses thus doesn't pair each with all of its terms.
    """
    entity = F.concat_ws(":", "kind", F.lower("value")).alias("entity")
    mentions = entities.select(*KEY, entity).distinct()
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(half), *KEY)) for half in range(2)))
    recurring = (
        mentions.groupBy("entity")
        .agg(F.count_distinct("text_key").alias("texts"), digest.alias("documents"))
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("documents")
        .agg(F.min("entity").alias("entity"))
        .select("entity")
    )
    mentions = join_lookup(mentions, recurring, ["entity"], "semi")
    return mentions.join(holders.select(*KEY, "copies"), KEY)


def _find_overlapping_terms(terms: DataFrame, spans: DataFrame) -> DataFrame:
    """The terms that overlap a span of their document.

    The join is by blocks of characters, so a long document doesn't pair all with all.
    """

    def blocks(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / _BLOCK_CHARS), F.floor(end / _BLOCK_CHARS))
        )

    low, high = F.col("low"), F.col("high")
    spans = spans.withColumnsRenamed({"start": "low", "end": "high"})
    spans = spans.withColumn("block", blocks(low, high))
    terms = terms.withColumn("block", blocks(F.col("start"), F.col("end")))
    overlap = (F.col("end") > low) & (F.col("start") < high)
    return join_lookup(terms, spans, [*KEY, "block"], "semi", overlap).drop("block")


def _find_non_entity_terms(
    texts: DataFrame, entities: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The terms that are no part of an entity, each with its ``general`` form."""
    terms = _find_spans(texts, [TERM]).select(
        *KEY, "start", "end", F.lower("value").alias("term")
    )
    parts = _find_overlapping_terms(terms, entities.select(*KEY, "start", "end"))
    free = terms.join(parts.select(*KEY, "start"), [*KEY, "start"], "anti")
    return free.withColumn("general", _generalise_term(F.col("term"), policy))


def _document_frequencies(
    texts: DataFrame, wanted: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each wanted ``form``, a term or a class of terms, the documents of the corpus with it.

    Only forms that share a hash bucket with a wanted one are shuffled, not the whole vocabulary.
    """

    def with_classes(terms: Column) -> Column:
        classes = F.transform(terms, lambda term: _generalise_term(term, policy))
        return F.concat(terms, F.array_distinct(classes))

    forms = let(F.array_distinct(TERM.matches(F.lower("text"))), with_classes)
    bucket = F.pmod(F.xxhash64("form"), F.lit(_FORM_BUCKETS)).alias("bucket")
    return (
        texts.select(F.explode(forms).alias("form"))
        .select("form", bucket)
        .join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "semi")
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
    )


def _find_disclosing_pairs(
    work: Workspace,
    texts: DataFrame,
    mentions: DataFrame,
    paired: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """The pairs of ``entity`` and ``form`` in which the form tells too much about the entity."""
    pairs = paired.groupBy("entity", "form").agg(
        F.sum("copies").alias("together"), F.count_distinct("text_key").alias("texts")
    )
    pairs = work.table(
        pairs.filter(F.col("texts") >= policy.min_texts), "co-occurrences"
    )
    frequencies = _document_frequencies(texts, pairs, policy)
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    pairs = join_lookup(
        join_lookup(pairs, entities, ["entity"]), frequencies, ["form"], "inner"
    )
    information = F.log2(texts.count() / F.col("with_entity"))
    disclosed = information + F.log2(F.col("together") / F.col("with_form"))
    too_much = (disclosed > 0) & (disclosed >= policy.max_disclosure * information)
    return pairs.filter(too_much).select("entity", "form")


def _find_disclosing_term_spans(
    work: Workspace,
    texts: DataFrame,
    holders: DataFrame,
    entities: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """All occurrences of a term in the documents that have an entity it discloses."""
    mentions = work.table(
        _find_frequent_entities(entities, holders, policy), "mentions"
    )
    terms = work.table(
        _find_non_entity_terms(holders.join(mentions, KEY, "semi"), entities, policy),
        "terms",
    )
    forms = F.explode(F.array_compact(F.array("term", "general"))).alias("form")
    paired = work.table(terms.select(*KEY, forms).distinct(), "forms").join(
        mentions, KEY
    )
    disclosing = _find_disclosing_pairs(work, texts, mentions, paired, policy)
    risky = join_lookup(paired, disclosing, ["entity", "form"], "semi").select(
        *KEY, "form"
    )
    risky = work.table(risky.distinct(), "risky-forms")
    classes = risky.toDF(*KEY, "general").withColumn("discloses", F.lit(True))
    replacement = F.coalesce(
        F.when(F.isnull("discloses"), F.col("general")), F.lit("[REDACTED]")
    )
    return (
        terms.join(risky.toDF(*KEY, "term"), [*KEY, "term"], "semi")
        .join(classes, [*KEY, "general"], "left")
        .select(*KEY, "start", "end", replacement.alias("replacement"))
        .withColumn("kind", F.lit(TERM.name))
    )


def _edits_by_document(spans: DataFrame) -> DataFrame:
    """Each document's spans in order, each with the position up to which earlier ones reach."""
    rank = F.array_position(
        F.lit([kind.name for kind in (*PII_PATTERNS, TERM)]), F.col("kind")
    )
    in_order = Window.partitionBy(*KEY).orderBy("start", "rank")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    edit = F.struct("start", "rank", "kind", "end", "replacement", "covered")
    return (
        spans.withColumn("rank", rank)
        .withColumn("covered", F.coalesce(covered, F.lit(0)))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )


def _apply_edits(wide_text: Column) -> Column:
    """Apply ``edits`` to a text in UTF-32, where a position is found without counting up to it."""

    def part(start: Column, end: Column) -> Column:
        characters = F.substring(wide_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), characters), "UTF-32")

    def up_to_end_of(edit: Column) -> Column:
        piece = F.concat(part(edit["covered"], edit["start"]), edit["replacement"])
        return F.when(edit["end"] > edit["covered"], piece)

    rest = part(F.array_max("edits.end"), F.floor(F.length(wide_text) / 4))
    return F.concat(F.array_join(F.transform("edits", up_to_end_of), ""), rest)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """A row per input row: ``doc_id``, its ``spans`` and the sanitised ``text``.

    A span has a ``kind`` (email, ip, card, phone or term), a ``start`` and an exclusive ``end`` in
    code points of the original. Spans are ordered by start, then by kind as listed; those of
    entities may overlap. An entity is replaced by its kind in brackets. Documents without an entity
    are left alone, and a null text comes back empty. Repeated rows get the same result and add no
    evidence towards ``min_texts``.
    """
    texts = select_keyed_texts(docs)
    with Workspace() as work:
        holders = texts.filter(
            any_of(kind.occurs_in(F.col("text")) for kind in PII_PATTERNS)
        )
        holders = holders.groupBy(*KEY, "text").agg(F.count("*").alias("copies"))
        holders = work.table(holders, "personal-texts")
        entities = work.table(_find_spans(holders, PII_PATTERNS), "entities")
        placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
        spans = union_by_name(
            entities.drop("value").withColumn("replacement", placeholder),
            _find_disclosing_term_spans(work, texts, holders, entities, policy),
        )
        edits = materialise_table(_edits_by_document(spans), "sanitising-edits")
    fields = ["kind", "start", "end"]
    spans = F.transform(
        "edits", lambda edit: F.struct([edit[name].alias(name) for name in fields])
    )
    edited = F.when(F.isnotnull("edits"), let(F.encode("text", "UTF-32"), _apply_edits))
    return texts.join(edits, KEY, "left").select(
        "doc_id",
        F.coalesce(spans, F.array()).alias("spans"),
        F.coalesce(edited, "text").alias("text"),
    )
