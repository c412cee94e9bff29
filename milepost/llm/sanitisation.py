"""Redact personal data and the terms that could disclose it (based on Sánchez and Batet, 2016).

Redacting an address is not enough if a rare word in the same document also identifies it. For a word
position sampled from the whole corpus, let ``c`` be "its document mentions this entity" and ``t`` "it
holds this term". The term's *disclosure* is the fraction of the entity's information content that it carries:

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Disclosure is 1 for a term that only co-occurs with the entity, and 0 for a term that is independent of it.
A term above the threshold is generalised to its longest prefix within the threshold, or removed if there is none.

Only documents that mention an entity are materialized or shuffled; the rest only contribute to the term counts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import iter_texts
from milepost.llm.frames import text_or_empty, unpack_row, pack_row
from milepost.llm.identifiers import Mention, find_identifiers
from milepost.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{N}]+"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_SANITISED_SCHEMA = f"struct<text: string, spans: {SPANS_SCHEMA}>"
_SANITISED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_CONTENTS_SCHEMA = (
    "struct<entities: array<string>, words: long, terms: map<string, int>>"
)
_CONTENTS_TYPE = pa.struct(
    {
        "entities": pa.list_(pa.string()),
        "words": pa.int64(),
        "terms": pa.map_(pa.string(), pa.int32()),
    }
)
# Number of most frequent forms whose counts are broadcast. Reduces shuffling without affecting results.
_COMMON_FORMS = 100_000


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for the entities to protect and the maximum disclosure allowed per term.

    ``protected_terms`` are words or phrases to protect in addition to identifiers, matched case-insensitively.
    ``prefix_lengths`` are the generalisations to try: with 4, ``Ambleside`` becomes ``ambl*``.
    """

    protected_terms: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    prefix_lengths: tuple[int, ...] = (4, 2)

    def mentions(self, text: str) -> list[Mention]:
        mentions = list(find_identifiers(text))
        if terms := tuple(filter(None, self.protected_terms)):
            matches = regex.finditer(
                r"(?i)(?<![\p{L}\p{N}])\L<terms>(?![\p{L}\p{N}])", text, terms=terms
            )
            mentions += [
                Mention("protected", *match.span(), match[0].lower())
                for match in matches
            ]
        return mentions


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise ``text`` and add a ``spans`` column listing the replaced ranges of the original text.

    Span offsets are in code points, end exclusive. Spans are ordered by kind (email, ip, card, phone,
    protected, term) and then by position. Every entity is protected, even if only one row mentions it.
    Every occurrence of a term that discloses an entity is replaced in the rows that mention that entity.

    Null texts, empty texts and texts without entities are unchanged and have no spans. Long texts are not
    truncated, and duplicate rows are counted separately. Overlapping spans are merged and use the first
    span's replacement. Empty input gives empty output. Other columns are preserved regardless of their
    contents, except that an existing ``spans`` column is overwritten.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_entity_spans(texts: pa.Array) -> pa.Array:
        mentions = map(policy.mentions, iter_texts(texts))
        spans = [
            [(kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in row]
            for row in mentions
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it for both the filter and the projection.
    with_spans = docs.select(
        pack_row(), find_entity_spans.asNondeterministic()("text").alias("spans")
    )
    entity_docs = materialize(
        with_spans.where("size(spans) > 0").withColumn(
            "document", F.monotonically_increasing_id()
        )
    )
    redacted = entity_docs.join(
        _compute_replacements(docs, entity_docs, policy), "document", "left"
    )
    # Use one UDF for both spans and text: each extra UDF would keep another Python worker alive per core.
    sanitised_col = F.arrow_udf(_sanitise_texts, _SANITISED_SCHEMA)(
        "row.text", "spans", "replacements"
    )
    redacted = redacted.select("row", sanitised_col.alias("clean"))
    unchanged = unpack_row(
        with_spans.where("size(spans) = 0"),
        text=F.col("row.text"),
        spans=F.col("spans"),
    )
    return unchanged.union(
        unpack_row(redacted, text=F.col("clean.text"), spans=F.col("clean.spans"))
    )


def _compute_replacements(
    docs: DataFrame, entity_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Build a ``replacements`` map per ``document`` for the terms that disclose any of its entities."""
    terms = docs.select(
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(TERM_PATTERN), 0)).alias(
            "term"
        )
    )
    forms = (
        terms.groupBy("term").count().select("count", _explode_generalisations(policy))
    )
    corpus_counts = materialize(
        forms.groupBy("form").agg(F.sum("count").alias("in_corpus"))
    )
    total_words = (
        corpus_counts.where(~F.col("form").endswith("*"))
        .agg(F.sum("in_corpus"))
        .first()[0]
        or 1
    )

    def exceeds_threshold(count_col: str) -> Column:
        information = F.log(total_words / F.col("context"))
        return (
            information + F.log(F.col(count_col) / F.col("in_corpus"))
            > policy.max_disclosure * information
        )

    contents = materialize(_extract_contents(entity_docs, policy))
    candidates = contents.select("document", "terms").join(
        materialize(_build_entity_contexts(contents)), "document"
    )
    candidates = candidates.select(
        "document", "entity", "context", F.explode("terms").alias("term", "count")
    )
    common_forms = F.broadcast(
        corpus_counts.orderBy(F.desc("in_corpus"), "form").limit(_COMMON_FORMS)
    )
    candidates = candidates.select("*", _explode_generalisations(policy)).join(
        common_forms, "form", "left"
    )
    # Prune forms that would stay within the threshold even if they made up the entity's entire context.
    candidates = candidates.where(
        F.col("in_corpus").isNull() | exceeds_threshold("context")
    ).drop("in_corpus")
    pairs = candidates.groupBy("entity", "context", "form").agg(
        F.sum("count").alias("together")
    )
    # Materialize so that Spark can split skewed join partitions when an entity or form has many pairs.
    disclosing = (
        materialize(pairs)
        .join(corpus_counts, "form")
        .where(exceeds_threshold("together"))
        .select("entity", "form")
    )

    unsafe_terms = candidates.join(materialize(disclosing), ["entity", "form"]).groupBy(
        "document", "term"
    )
    unsafe_terms = unsafe_terms.agg(
        F.min("level").alias("first"), F.max("level").alias("last")
    ).where("first = 0")
    replacement = F.coalesce(
        F.get(_generalise_term(policy), F.col("last") + 1), F.lit("")
    )
    replacements = F.map_from_entries(F.collect_list(F.struct("term", replacement)))
    return unsafe_terms.groupBy("document").agg(replacements.alias("replacements"))


def _extract_contents(entity_docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Extract the distinct ``entities``, word count (``words``) and term counts (``terms``) of each ``document``.

    Words inside mentions are included, consistent with the corpus counts.
    """

    @F.arrow_udf(_CONTENTS_SCHEMA)
    def contents_udf(texts: pa.Array) -> pa.Array:
        # Convert to Arrow row by row: a whole batch of terms uses a lot of memory as Python objects.
        rows = [pa.array([], _CONTENTS_TYPE)]
        for text in iter_texts(texts):
            entities = {
                f"{kind}:{value}" for kind, _, _, value in policy.mentions(text)
            }
            term_counts = Counter(regex.findall(TERM_PATTERN, text))
            rows.append(
                pa.array(
                    [
                        (
                            sorted(entities),
                            term_counts.total(),
                            list(term_counts.items()),
                        )
                    ],
                    _CONTENTS_TYPE,
                )
            )
        return pa.concat_arrays(rows)

    return entity_docs.select(
        "document", contents_udf("row.text").alias("contents")
    ).select("document", "contents.*")


def _build_entity_contexts(contents: DataFrame) -> DataFrame:
    """Return (``entity``, ``document``) pairs with ``context``, the total word count of the entity's documents.

    Entities with the same document set are disclosed by the same terms, so only one representative is kept.
    Otherwise a long list of addresses would produce a cross product of its addresses and words.
    """
    mentions = contents.select(
        "document", "words", F.explode("entities").alias("entity")
    )
    mentions = mentions.withColumn("entity", F.xxhash64("entity"))
    entities = mentions.groupBy("entity").agg(
        F.sum("words").alias("context"),
        F.bit_xor(F.xxhash64("document")).alias("documents"),
    )
    representatives = (
        entities.groupBy("documents", "context")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return mentions.join(materialize(representatives), "entity").select(
        "entity", "document", "context"
    )


def _generalise_term(policy: SanitisationPolicy) -> Column:
    """Return an array of the lowercased ``term`` followed by its prefixes, longest first."""
    term = F.lower("term")
    prefixes = (
        F.when(
            F.length(term) >= length, F.concat(F.substring(term, 1, length), F.lit("*"))
        )
        for length in sorted(set(policy.prefix_lengths), reverse=True)
    )
    return F.array_compact(F.array(term, *prefixes))


def _explode_generalisations(policy: SanitisationPolicy) -> Column:
    return F.posexplode(_generalise_term(policy)).alias("level", "form")


def _sanitise_texts(
    texts: pa.Array, mentions: pa.Array, replacements: pa.Array
) -> pa.Array:
    """Replace mentions and disclosing terms, returning each sanitised text with its replaced spans."""
    rows = [pa.array([], _SANITISED_TYPE)]
    for text, doc_mentions, doc_replacements in zip(
        iter_texts(texts), mentions, replacements
    ):
        spans = [
            (span["kind"], span["start"], span["end"], span["replacement"])
            for span in doc_mentions.as_py()
        ]
        spans += _find_term_spans(text, spans, dict(doc_replacements.as_py() or ()))
        rows.append(pa.array([(_replace_spans(text, spans), spans)], _SANITISED_TYPE))
    return pa.concat_arrays(rows)


def _find_term_spans(
    text: str, mentions: list[tuple], replacements: dict[str, str]
) -> list[tuple]:
    """Return a span for each occurrence of a term in ``replacements`` that does not overlap a mention."""
    mention_mask = bytearray(len(text))
    for _, start, end, _ in mentions:
        mention_mask[start:end] = b"\1" * (end - start)
    matches = (
        match
        for match in regex.finditer(TERM_PATTERN, text)
        if match[0] in replacements
    )
    return [
        ("term", *match.span(), replacements[match[0]])
        for match in matches
        if mention_mask.find(1, *match.span()) < 0
    ]


def _replace_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
