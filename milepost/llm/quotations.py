"""Reconstruct conversation threads from quoted text in emails and forum posts.

Lines that start with ``>`` are quotes, and the number of markers is the nesting level. Every line and
sentence is normalised and hashed, so that trimmed and rewrapped quotes still match. A quoted passage
is joined to the latest earlier message that contains it unquoted. A message's parent is the one it
quotes most at the shallowest level with a sufficient match.

Only DataFrame functions are used. Links are computed from hashes alone, without shuffling text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import let, with_row_index, text_or_empty
from milepost.sources.scratch import materialize

MIN_EVIDENCE = 20
MAX_TURNS = 256
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
DEFAULT_ROLE = "user"

# An attribution line such as "On Monday, Kim wrote:" just above a quote, in English, German, French or Spanish.
_ATTRIBUTION = r"(?md)^(?=.*:[ \t]*\n\s*+>).*(?<!\p{L})(?:wrote|writes|schrieb|écrit|escribió)[ :].*\n"
_QUOTE_MARKS = r"^[ \t>]*"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
_SENTENCE_END = r"[.!?。！？]"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def link_quotations(messages: DataFrame, min_evidence: int = MIN_EVIDENCE) -> DataFrame:
    """Assign each row of ``message_id``, ``sent`` (any type that sorts by time), ``role`` and ``text`` to a thread.

    Returns ``message_id``, ``role``, ``text`` (quotes removed), ``turn`` (number of ancestors) and four
    message indices: its own chronological ``number``, that of its ``parent``, and those of the first
    messages in its ``thread`` and ``branch``. The first reply to a message continues its branch, and
    each later reply starts a new one. A link must match at least ``min_evidence`` alphanumeric
    characters, or everything quoted at that level.

    A message with no matched quotes starts a thread. Null text is treated as empty, and long texts are not
    truncated. Null timestamps sort first, and ties are broken by id. Identical rows are deduplicated; rows that
    differ are separate messages even if they share an id. Empty input gives empty output, and other columns
    are ignored.
    """
    text = F.regexp_replace(
        F.replace(text_or_empty(), F.lit("\r\n"), F.lit("\n")), _ATTRIBUTION, ""
    )
    content_hash = F.xxhash64(F.isnull("role"), "role", text_or_empty()).alias(
        "content"
    )
    keyed = messages.select(
        F.struct("sent", "message_id", content_hash).alias("key"),
        "role",
        text.alias("text"),
    )
    keyed = keyed.withColumn("passages", _extract_passages(F.col("text")))
    # Materialize so that messages are read and parsed once. Only their keys are sorted.
    parsed = materialize(keyed.withColumn("text", _strip_quotations(F.col("text"))))
    message_numbers = with_row_index(
        parsed.select("key").distinct().orderBy("key"), "number"
    )
    passages = (
        parsed.select("key", "passages")
        .dropDuplicates(["key"])
        .join(message_numbers, "key")
    )
    parents = materialize(
        _find_parents(
            _find_quote_sources(passages, message_numbers.count()), min_evidence
        )
    )
    threads = message_numbers.join(
        _resolve_threads(message_numbers.select("number"), parents), "number"
    )
    texts = parsed.drop("passages").dropDuplicates(["key"])
    return texts.join(threads, "key").select(
        "key.message_id", "role", "text", "turn", "number", "parent", "thread", "branch"
    )


def format_conversations(
    linked: DataFrame, max_turns: int = MAX_TURNS, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Format ``link_quotations`` output as chat transcripts, one row per ``thread``, ``branch`` and ``part``.

    A part holds up to ``max_turns`` turns of its thread, which bounds row size. ``follows`` is the parent number
    of the part's first message. ``message_ids`` are in reply order, and ``text`` renders each role and text
    with ``template``. Quote-only messages appear in ``message_ids`` but are omitted from ``text``.
    """
    role = F.coalesce("role", F.lit(DEFAULT_ROLE))
    rendered_turn = F.when(
        F.col("text") != "", F.format_string(template, role, "text")
    ).alias("shown")
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "parent", "message_id", rendered_turn))
    ).alias("turns")
    parts = linked.groupBy(
        "thread", "branch", F.expr(f"turn div {max_turns:d}").alias("part")
    ).agg(turns)
    return parts.selectExpr(
        "thread",
        "branch",
        "part",
        "turns[0].parent AS follows",
        "turns.message_id AS message_ids",
        "array_join(turns.shown, '') AS text",
    )


def _strip_quotations(text: Column) -> Column:
    unquoted = F.regexp_replace(text, _QUOTED_LINE, "")
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def _extract_passages(text: Column) -> Column:
    """Return the quote ``level``, ``hash`` and ``length`` of each distinct line and sentence in a text."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(
            level.alias("level"), F.btrim(line, F.lit(" \t>")).alias("words")
        )

    def hash_passage(passage: Column) -> Column:
        # Most stripped characters are spaces, and a literal replace removes them much faster than the regex.
        return let(
            F.regexp_replace(
                F.replace(passage["words"], F.lit(" ")), _NOT_ALPHANUMERIC, ""
            ),
            lambda cleaned: F.struct(
                passage["level"].alias("level"),
                F.xxhash64(cleaned).alias("hash"),
                F.length(cleaned).alias("length"),
            ),
        )

    lines = F.transform(F.split(F.lower(text), "\n"), parse_line)
    passages = F.transform(
        let(lines, lambda parsed: F.array_union(parsed, _split_sentences(parsed))),
        hash_passage,
    )
    return F.array_distinct(F.filter(passages, lambda passage: passage["length"] > 0))


def _split_sentences(lines: Column) -> Column:
    """Split each paragraph (consecutive non-blank lines at the same quote level) into sentences."""

    def prepend_separator(line: Column, index: Column) -> Column:
        is_continuation = (line["level"] == F.get(lines, index - 1)["level"]) & (
            line["words"] != ""
        )
        paragraph_prefix = F.concat(
            F.lit("\n"), line["level"].cast("string"), F.lit(".")
        )
        return F.concat(
            F.when(is_continuation, " ").otherwise(paragraph_prefix), line["words"]
        )

    def attach_level(parts: Column) -> Column:
        level = parts[0].cast("int").alias("level")
        return F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda sentence: F.struct(level, sentence.alias("words")),
        )

    paragraphs = F.split(F.array_join(F.transform(lines, prepend_separator), ""), "\n")
    return F.flatten(
        F.transform(
            paragraphs,
            lambda paragraph: let(F.split(paragraph, _SENTENCE_END), attach_level),
        )
    )


def _find_parents(quotes: DataFrame, min_evidence: int) -> DataFrame:
    """Return the ``parent`` of each message ``number`` that has one."""
    matches = quotes.groupBy("number", "level", "original").agg(
        F.sum("length").alias("matched")
    )
    matches = matches.withColumn(
        "quoted", F.sum("matched").over(Window.partitionBy("number", "level"))
    )
    candidates = matches.where(
        f"original IS NOT NULL AND matched >= least({min_evidence:d}, quoted)"
    )
    return candidates.groupBy("number").agg(
        F.expr("max(struct(-level, matched, original)).original AS parent")
    )


def _find_quote_sources(passages: DataFrame, n_messages: int) -> DataFrame:
    """Return each quoted passage with its source message number in ``original``, or null if unmatched.

    Common passages such as greetings can appear in most messages and skew a window partition. Occurrences
    are therefore ordered within buckets of consecutive messages, then across buckets. Both the bucket size
    and the bucket count are limited to about the square root of ``n_messages``.
    """
    bucket = F.expr(f"number div {math.isqrt(n_messages) + 1}").alias("period")
    occurrences = passages.select("number", bucket, F.inline("passages"))
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy("hash", "period")
        .orderBy("number")
        .rangeBetween(*preceding_frame)
    )
    quotes = occurrences.withColumn(
        "near", F.max(F.expr("if(level = 0, number, NULL)")).over(bucket_window)
    ).where("level > 0")
    latest_per_bucket = occurrences.groupBy("hash", "period").agg(
        F.expr("max(if(level = 0, number, NULL)) AS latest")
    )
    prior_source = F.max("latest").over(
        Window.partitionBy("hash").orderBy("period").rowsBetween(*preceding_frame)
    )
    fallback_sources = latest_per_bucket.select(
        "hash", "period", prior_source.alias("far")
    ).where("far IS NOT NULL")
    return quotes.join(fallback_sources, ["hash", "period"], "left").withColumn(
        "original", F.coalesce("near", "far")
    )


def _resolve_threads(message_numbers: DataFrame, parents: DataFrame) -> DataFrame:
    """Resolve thread, branch and turn by pointer doubling: each iteration doubles the ancestor depth covered."""
    first_replies = parents.groupBy("parent").agg(
        F.min("number").alias("number"), F.lit(True).alias("continues")
    )
    links = message_numbers.join(parents, "number", "left").join(
        first_replies.drop("parent"), "number", "left"
    )
    state = materialize(
        links.selectExpr(
            "number",
            "parent",
            "nvl(parent, number) AS thread",
            "if(parent IS NULL, 0L, 1L) AS turn",
            "if(continues, NULL, number) AS branch",
            "parent IS NULL AS settled",
        )
    )
    resolved = state.where("settled")
    unresolved = state.where("NOT settled")
    while not unresolved.isEmpty():
        ancestors = resolved.union(unresolved).selectExpr(
            "number AS thread", "struct(thread, turn, branch, settled) AS above"
        )
        state = materialize(
            unresolved.join(ancestors, "thread").selectExpr(
                "number",
                "parent",
                "above.thread",
                "turn + above.turn AS turn",
                "nvl(branch, above.branch) AS branch",
                "above.settled",
            )
        )
        resolved = resolved.union(state.where("settled"))
        unresolved = state.where("NOT settled")
    return resolved.drop("settled")
