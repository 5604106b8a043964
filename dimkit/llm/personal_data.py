"""Mask personal data (PII) and the terms that could disclose it.

Protected entities are detected by regex: e-mail addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough if the text also contains a correlated term, such as a street name that only ever co-occurs with that
number. Each term ``t`` in such a text is therefore scored against each of its entities ``e``, using corpus-wide
document frequencies:

    disclosure(e, t) = PMI(e, t) / IC(e) = log(P(e | t) / P(e)) / log(1 / P(e))

This is the fraction of the entity's information content that the term discloses (Sánchez and Batet, "C-sanitized: A
privacy model for document redaction and sanitization", 2016).

Most entities occur in only one text, where raw counts would imply that every unique word fully discloses them. When a
term and an entity co-occur in a single text, the count is therefore smoothed: one of those documents is weighted by
how often the term's other documents contain an entity of the same kind. With ``n`` denoting document counts:

    P(e | t) = (n(e, t) - 1 + (n(kind, t) - 1 + P(e)) / n(t)) / n(t)

Terms are also scored against each group ``g`` that an entity belongs to, namely its kind and its e-mail domain:

    P(g | t) = (n(g, t) - 1 + P(g)) / n(t)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_substr,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from dimkit.llm.columns import evaluate_once, text_or_empty
from dimkit.llm.decisions import join_annotations
from dimkit.llm.identifiers import IDENTIFIERS
from dimkit.llm.workspace import Materialiser, workspace
from dimkit.operators.joins import join_on_id
from dimkit.operators.key_filter import prefilter_by_keys
from dimkit.sources.storage import materialize

TERM_KIND = "term"
KINDS = [*(identifier.kind for identifier in IDENTIFIERS), TERM_KIND]

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def first_letters(term: Column) -> Column:
    """Generalise a term to its three-character prefix followed by a wildcard."""
    return concat(substring(term, 1, 3), lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` to every row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Spans are
    ordered by kind as in ``KINDS``, then by start. Entities of different kinds may overlap, in which case their union
    is masked. Terms are runs of letters and digits, compared in lower case. A term gets a span if it co-occurs with an
    entity and its disclosure of that entity, its e-mail domain or its kind exceeds ``max_disclosure``. A term found in
    only one document is indistinguishable from chance and is kept. ``generalise`` maps a term to a broader one or null.

    Texts without an entity, including null and empty texts, get no spans and are unchanged (null becomes empty).
    Ids are ignored. Duplicate rows count as separate documents but as a single text.
    """
    text = text_or_empty()
    has_entity = when(
        text.rlike("[0-9@]"),
        array_max(array(*(spec.occurs_in(text) for spec in IDENTIFIERS))),
    )
    text_counts = (
        docs.filter(has_entity).groupBy("text").agg(count("*").alias("copies"))
    )
    id_columns = {"digest": sha2("text", 256), "number": monotonically_increasing_id()}
    pii_texts = materialize(text_counts.withColumns(id_columns), "exposed")
    entities = materialize(_find_entity_spans(pii_texts), "entities")
    with workspace(docs.sparkSession, "terms") as store:
        disclosing_terms = materialize(
            _find_disclosing_terms(
                docs, pii_texts, entities, max_disclosure, generalise, store
            ),
            "risky",
        )
    replacements = _replacements(disclosing_terms, generalise)
    masks = entities.withColumn(
        "replacement", concat(lit("<"), upper("kind"), lit(">"))
    )
    span_columns = ["digest", "kind", "start", "end", "replacement"]
    spans = masks.select(*span_columns).unionByName(
        _find_term_spans(pii_texts, replacements).select(*span_columns)
    )
    annotated = join_annotations(
        docs, _rewritten(pii_texts, spans), {"digest": sha2(text, 256)}
    )
    return annotated.withColumns(
        {
            "spans": coalesce("spans", array()),
            "sanitised_text": coalesce("sanitised_text", text),
        }
    )


def _extract_matches(
    kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Extract all regex matches. ``advance`` is the distance in code points between consecutive match ends."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                is_valid(value).alias("valid"),
            ),
        )

    return evaluate_once(split("text", pattern), build_match_structs)


def _locate_matches(texts: DataFrame, matches: Column) -> DataFrame:
    """Return one row per valid match, with its ``start`` and ``end`` offsets."""
    window = (
        Window.partitionBy("digest", "kind")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = texts.select("digest", "copies", inline_outer(matches)).withColumn(
        "end", F.sum("advance").over(window)
    )
    return (
        spans.filter("valid")
        .withColumn("start", col("end") - F.length("value"))
        .drop("index", "advance", "valid")
    )


def _find_entity_spans(pii_texts: DataFrame) -> DataFrame:
    """Find the spans of protected entities, with each one's kind and canonical form in ``entity``."""
    spans = _locate_matches(
        pii_texts,
        concat(
            *(
                _extract_matches(spec.kind, spec.pattern, spec.is_valid)
                for spec in IDENTIFIERS
            )
        ),
    )
    canonical_forms = (
        when(col("kind") == spec.kind, spec.canonical(col("value")))
        for spec in IDENTIFIERS
    )
    return spans.withColumn(
        "entity", concat_ws(":", "kind", coalesce(*canonical_forms))
    )


def _explode_term_forms(generalise: Callable[[Column], Column]) -> Column:
    """Explode the text into one row per distinct term or generalised form."""
    raw_terms = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    term_forms = evaluate_once(
        transform(raw_terms, lambda raw_term: lower(raw_term)),
        lambda terms: array_union(
            terms, transform(terms, lambda term: generalise(term))
        ),
    )
    return explode_outer(term_forms).alias("term")


def _find_subjects(pii_texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per text ``number`` and ``subject`` (an entity or entity group), with its document count."""

    def build_subject(name: Column, is_group: bool) -> Column:
        return struct(name.alias("subject"), lit(is_group).alias("is_group"))

    domain = regexp_substr("entity", lit("@.+"))
    subjects = array(
        build_subject(col("entity"), False),
        build_subject(domain, True),
        build_subject(col("kind"), True),
    )
    numbered = entities.join(pii_texts.select("digest", "number"), "digest")
    mentions = (
        numbered.select("number", "copies", "kind", inline(subjects))
        .dropna(subset="subject")
        .distinct()
    )
    subject_counts = mentions.groupBy("subject").agg(
        F.sum("copies").alias("with_subject"), count("*").alias("texts")
    )
    # Entities of one kind that are unique to a text all score the same, and domains unique to it score no higher,
    # so collapse them into a single subject.
    is_singleton = (col("texts") == 1) & (col("subject") != col("kind"))
    collapsed = {
        "subject": when(is_singleton, concat_ws("#", "kind", "number")).otherwise(
            col("subject")
        ),
        "is_group": col("is_group") & ~is_singleton,
    }
    return (
        join_on_id(mentions, subject_counts, "subject", "inner")
        .withColumns(collapsed)
        .drop("texts")
        .distinct()
    )


def _find_disclosing_terms(
    docs: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    max_disclosure: float,
    generalise: Callable[[Column], Column],
    store: Materialiser,
) -> DataFrame:
    """Return the (``digest``, ``term``) pairs where the term discloses a subject of the text (``_find_subjects``)."""
    prior = col("with_subject") / float(docs.count())

    def exceeds_threshold(joint_count: Column) -> Column:
        information = -log(prior)
        return (
            log(joint_count / col("with_term")) + information
            > max_disclosure * information
        )

    subjects = store(_find_subjects(pii_texts, entities))
    context_terms = store(pii_texts.select("number", _explode_term_forms(generalise)))
    corpus_terms = prefilter_by_keys(
        docs.select(_explode_term_forms(generalise)), context_terms, ["term"]
    )
    term_counts = join_on_id(
        context_terms,
        corpus_terms.groupBy("term").agg(count("*").alias("with_term")),
        "term",
        "inner",
    )
    # Prune early: most terms are too common to disclose the subject even if they co-occurred with every mention of it.
    cooccurrences = store(
        store(term_counts)
        .join(subjects, "number")
        .filter(exceeds_threshold(col("with_subject")))
    )
    pairs = cooccurrences.groupBy(
        "subject", "term", "kind", "is_group", "with_subject", "with_term"
    ).agg(F.sum("copies").alias("together"), count("*").alias("texts"))
    # Smoothing only lowers counts, so it is safe to filter on raw ones. Keep the kind-level rows for the backoff.
    is_kind = col("subject") == col("kind")
    pairs = store(pairs.filter(is_kind | exceeds_threshold(col("together"))))
    kind_counts = pairs.filter(is_kind).select(
        "term", "kind", col("together").alias("with_kind")
    )
    backoff = (col("with_kind") - 1 + prior) / col("with_term")
    pseudocount = (
        when(col("is_group"), prior).when(col("texts") == 1, backoff).otherwise(1)
    )
    candidates = join_on_id(
        pairs.filter(exceeds_threshold(col("together"))),
        kind_counts,
        ["term", "kind"],
        "inner",
    )
    disclosing_pairs = store(
        candidates.filter(exceeds_threshold(col("together") - 1 + pseudocount)).select(
            "term", "subject"
        )
    )
    join_keys = ["term", "subject"]
    disclosing_terms = join_on_id(
        prefilter_by_keys(cooccurrences, disclosing_pairs, join_keys),
        disclosing_pairs,
        join_keys,
        "left_semi",
    ).select("number", "term")
    return (
        disclosing_terms.distinct()
        .join(pii_texts.select("number", "digest"), "number")
        .select("digest", "term")
    )


def _replacements(
    disclosing_terms: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Map each ``term`` to a ``replacement``: its generalised form, or "" if that is also disclosing in the text."""
    disclosing_forms = disclosing_terms.select(
        "digest", col("term").alias("general"), lit("").alias("nothing")
    )
    generalised = disclosing_terms.withColumn("general", generalise(col("term")))
    return generalised.join(disclosing_forms, ["digest", "general"], "left").select(
        "digest", "term", coalesce("nothing", "general", lit("")).alias("replacement")
    )


def _find_term_spans(pii_texts: DataFrame, replacements: DataFrame) -> DataFrame:
    affected = pii_texts.join(replacements, "digest", "left_semi")
    terms = _locate_matches(
        affected, _extract_matches(TERM_KIND, _TERM_PATTERN, lambda _: lit(True))
    )
    return terms.withColumn("term", lower("value")).join(
        replacements, ["digest", "term"]
    )


def _rewritten(pii_texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Build ``spans`` and ``sanitised_text`` for each text. Term spans contained in an entity span are dropped."""
    kind_rank = array_position(lit(KINDS), col("kind"))
    window = Window.partitionBy("digest").orderBy("start", desc("end"), kind_rank)
    masked_to = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    extends_mask = col("end") > col("masked_to")
    retained_spans = spans.withColumn("masked_to", masked_to).filter(
        extends_mask | (col("kind") != TERM_KIND)
    )
    ranked_span = struct(
        kind_rank, struct("kind", "start", "end", "replacement").alias("span")
    )
    per_text = retained_spans.groupBy("digest").agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans"),
        sort_array(
            collect_list(
                when(extends_mask, struct("masked_to", "start", "replacement"))
            )
        ).alias("edits"),
        F.max("end").alias("last_end"),
    )

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(
                F.slice(characters, (start + 1).cast("int"), length.cast("int")), ""
            )

        parts = transform(
            "edits",
            lambda edit: concat(
                slice_text(edit["masked_to"], edit["start"]), edit["replacement"]
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(col("last_end"), size(characters))
        )

    # Array slicing is linear in the slice length, whereas each substring call would scan the text from the start.
    sanitised = evaluate_once(split("text", ""), apply_edits)
    return pii_texts.join(per_text, "digest").select(
        "digest", "spans", sanitised.alias("sanitised_text")
    )
