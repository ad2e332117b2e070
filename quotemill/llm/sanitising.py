"""Information-theoretic sanitisation: redact identifiers and the terms that disclose them.

Masking an address is of little use if a name or street that always co-occurs with it remains.
Following Sánchez and Batet ("C-sanitized", 2016), a term ``t`` discloses a protected entity ``c``
when their pointwise mutual information approaches the entity's information content:

    PMI(c; t) = log2(p(c, t) / (p(c) p(t)))  >=  max_disclosure * -log2 p(c)

Probabilities are document frequencies divided by the corpus size. A disclosing term is replaced by
its generalisation if that discloses no entity in the document, and is redacted otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    format_string,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quotemill.llm.identifiers import find_identifier_spans, may_contain_identifier
from quotemill.llm.spans import between, sort_spans, bind_once, located, replace_spans
from quotemill.workspace import ScratchSpace, materialize, releasing_shuffles

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_OUTPUT_COLUMNS = ("spans", "sanitised")

# Floating-point tolerance in bits, so a term that only occurs with an entity fully discloses it.
_ROUNDING_TOLERANCE = 1e-9


def leading_characters(term: Column) -> Column:
    """Generalise a term to its first two characters plus ``*``; null if it has two or fewer."""
    return when(length(term) > 2, concat(substring(term, 1, 2), lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for flagging a term as disclosing, and the rule for generalising it.

    A term co-occurs with an entity if both appear anywhere in the same document. They must co-occur
    in at least ``min_contexts`` contexts; otherwise incidental rare words and duplicate texts would
    cause false positives. A document contributes the smaller of the two occurrence counts, and
    documents with the same terms around their identifiers count once.
    ``generalise`` maps a lowercase term to a broader one, or to null.
    """

    max_disclosure: float = 0.9
    min_contexts: int = 2
    generalise: Callable[[Column], Column] = leading_characters


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans`` (kind, start, end, replacement) and the ``sanitised`` form of ``text``.

    The protected entities are the identifiers found anywhere in ``docs``. Identifier spans come
    first, ordered by kind and start. They are followed by a span of kind ``term`` for each
    occurrence, outside the identifiers, of a term that discloses an entity in that document.
    Documents without identifiers are unchanged.

    Every row, including duplicates, is returned and counted as a document. Null and empty texts
    have no spans and stay null or empty. Existing output columns are overwritten and other columns
    pass through. Empty input gives empty output.
    """
    input_df = docs.drop(*_OUTPUT_COLUMNS)
    text = col("text")
    candidates = input_df.filter(may_contain_identifier(text)).select(
        monotonically_increasing_id().alias("doc"),
        struct("*").alias("row"),
        find_identifier_spans(text).alias("identifiers"),
    )
    candidates = materialize(candidates, "identifiers")
    clean_docs = input_df.filter(~may_contain_identifier(text))
    with ScratchSpace(docs.sparkSession, "disclosure") as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        disclosing_terms = _find_disclosing_terms(
            _extract_entities_and_terms(candidates),
            clean_docs,
            input_df.count(),
            policy,
            scratch,
        )
        replacements = materialize(
            _build_replacement_maps(scratch.table(disclosing_terms), policy),
            "term-changes",
        )

    spans_df = candidates.join(replacements, "doc", "left").select(
        "row",
        _build_redaction_spans(
            col("row.text"), col("identifiers"), col("changes")
        ).alias("spans"),
    )
    sanitised_df = spans_df.withColumn(
        "sanitised", replace_spans(col("row.text"), col("spans"))
    )
    unchanged_df = clean_docs.withColumns(
        {"spans": array().cast(_SPANS_SCHEMA), "sanitised": text}
    )
    return unchanged_df.unionByName(sanitised_df.select("row.*", *_OUTPUT_COLUMNS))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _with_generalisations(terms: Column, policy: DisclosurePolicy) -> Column:
    return bind_once(
        array_distinct(terms),
        lambda unique_terms: array_union(
            unique_terms, transform(unique_terms, lambda term: policy.generalise(term))
        ),
    )


def _extract_entities_and_terms(candidates: DataFrame) -> DataFrame:
    """Return each doc's ``entities``, ``terms`` and ``wording`` (a hash of non-identifier terms)."""
    gaps = between(col("row.text"), sort_spans(col("identifiers")))
    entity_values = transform(
        "entities", lambda entity: substring_index(entity, ":", -1)
    )
    return candidates.select(
        "doc",
        col("identifiers.entity").alias("entities"),
        _extract_terms(array_join(gaps, " ")).alias("around"),
    ).select(
        "doc",
        "entities",
        concat("around", _extract_terms(array_join(entity_values, " "))).alias("terms"),
        xxhash64("around").alias("wording"),
    )


def _filter_by_min_contexts(
    df: DataFrame, keys: list[str], count_col: str, policy: DisclosurePolicy
) -> DataFrame:
    """Return the ``keys`` that meet ``min_contexts``, with their document count in ``count_col``."""
    return (
        df.groupBy(*keys, "wording")
        .agg(count("*").alias("copies"), F.max("contexts").alias("contexts"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias(count_col), F.sum("contexts").alias("contexts"))
        .filter(col("contexts") >= policy.min_contexts)
        .drop("contexts")
    )


def _find_disclosing_terms(
    parsed_docs: DataFrame,
    clean_docs: DataFrame,
    num_docs: int,
    policy: DisclosurePolicy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (doc, term) for each original or generalised term that discloses an entity in doc."""
    information_content = log2(num_docs / col("with_entity"))

    def is_disclosing(joint_count_col: str) -> Column:
        pmi = information_content + log2(col(joint_count_col) / col("with_term"))
        return pmi + _ROUNDING_TOLERANCE >= policy.max_disclosure * information_content

    # Materialize the counts to get plain joins, where Spark can split skewed term or entity keys.
    term_counts = scratch.table(
        clean_docs.select(_extract_terms(col("text")).alias("terms"))
        .union(parsed_docs.select("terms"))
        .select(explode(_with_generalisations(col("terms"), policy)).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    docs_with_entities = scratch.table(parsed_docs.filter(size("entities") > 0))
    mentions = scratch.table(
        docs_with_entities.select("doc", "wording", explode("entities").alias("entity"))
        .groupBy("doc", "wording", "entity")
        .agg(count("*").alias("contexts"))
    )
    entity_counts = scratch.table(
        _filter_by_min_contexts(mentions, ["entity"], "with_entity", policy)
    )
    mentions = scratch.table(
        mentions.join(entity_counts.filter(information_content > 0), "entity")
    )

    # Prune before pairing: an entity's document frequency bounds its co-occurrence count. A term
    # too frequent to disclose a document's most common entity cannot disclose the others either.
    may_disclose = is_disclosing("with_entity")
    max_entity_counts = mentions.groupBy("doc").agg(
        F.max("with_entity").alias("with_entity")
    )
    generalised_terms = transform("terms", lambda term: policy.generalise(term))
    terms = scratch.table(
        docs_with_entities.join(max_entity_counts, "doc")
        .select(
            "doc",
            "with_entity",
            explode(concat("terms", generalised_terms)).alias("term"),
        )
        .groupBy("doc", "with_entity", "term")
        .agg(count("*").alias("occurrences"))
    )
    terms = scratch.table(
        terms.join(term_counts, "term").filter(may_disclose).drop("with_entity")
    )
    pairs = (
        mentions.join(terms, "doc")
        .filter(may_disclose)
        .withColumn("contexts", least("contexts", "occurrences"))
    )
    pair_counts = _filter_by_min_contexts(
        pairs, ["entity", "term", "with_entity", "with_term"], "both", policy
    )
    disclosing_pairs = scratch.table(
        pair_counts.filter(is_disclosing("both")).select("entity", "term")
    )
    return (
        pairs.join(disclosing_pairs, ["entity", "term"], "semi")
        .select("doc", "term")
        .distinct()
    )


def _build_replacement_maps(
    disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Build a term-to-replacement map for each document that has disclosing terms."""
    unsafe_terms = disclosing_terms.select(
        "doc", col("term").alias("broader"), lit(1).alias("hit")
    )
    is_safe = col("broader").isNotNull() & col("hit").isNull()
    return (
        disclosing_terms.withColumn("broader", policy.generalise(col("term")))
        .join(unsafe_terms, ["doc", "broader"], "left")
        .withColumn(
            "replacement",
            when(is_safe, col("broader")).otherwise(REDACTION_PLACEHOLDER),
        )
        .groupBy("doc")
        .agg(
            map_from_entries(collect_list(struct("term", "replacement"))).alias(
                "changes"
            )
        )
    )


def _build_redaction_spans(
    text: Column, identifiers: Column, replacements: Column
) -> Column:
    def build_identifier_span(identifier: Column) -> Column:
        mask = format_string("[%s]", upper(identifier["kind"]))
        return struct(identifier["kind"], identifier["start"], identifier["end"], mask)

    def build_term_span(term: Column, offset: Column) -> Column:
        replacement = try_element_at(replacements, lower(term["value"]))
        return struct(
            lit("term"), term["start"] + offset, term["end"] + offset, replacement
        )

    def find_spans_in_gap(gap: Column, end: Column) -> Column:
        terms = located(coalesce(gap, lit("")), TERM_PATTERN)
        return bind_once(
            end - length(gap),
            lambda offset: transform(terms, lambda t: build_term_span(t, offset)),
        )

    def find_term_spans(sorted_identifiers: Column) -> Column:
        gap_ends = array_append(sorted_identifiers["start"], length(text))
        return flatten(
            zip_with(between(text, sorted_identifiers), gap_ends, find_spans_in_gap)
        ).cast(_SPANS_SCHEMA)

    term_spans = when(
        replacements.isNotNull(), bind_once(sort_spans(identifiers), find_term_spans)
    )
    return concat(
        transform(identifiers, build_identifier_span).cast(_SPANS_SCHEMA),
        F.filter(
            term_spans.otherwise(array()), lambda term: term["replacement"].isNotNull()
        ),
    )
