"""All addresses, numbers, names and diagnoses in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from milepost.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from milepost.llm.queries import personal_data, read_corpus_table
from milepost.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.corpus import documents, collect_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER_DOCUMENTS = [
    (
        100 + i,
        "Write to the office in town. Ask for amber, bread and a quiet table at noon.",
    )
    for i in range(200)
]


def reference_pattern_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_term_spans(texts: dict[int, str]) -> list[tuple]:
    """Find identifying term spans by scoring each entity against every word in the documents that mention it."""

    def get_term_forms(word: re.Match) -> list[str]:
        term = word[0].lower()
        return [
            term,
            *(term[:length] + "*" for length in (4, 2) if len(term) >= length),
        ]

    def find_words(doc_ids) -> list[re.Match]:
        return [
            word
            for doc_id in doc_ids
            for word in re.finditer(r"[^\W_]+", texts[doc_id])
        ]

    doc_ids_by_entity = defaultdict(set)
    identifying_forms_by_doc = defaultdict(set)
    spans = []
    for doc_id, text in texts.items():
        for mention in find_identifiers(text):
            doc_ids_by_entity[mention.kind, mention.value].add(doc_id)
    corpus_words = find_words(texts)
    corpus_counts = Counter(
        form for word in corpus_words for form in get_term_forms(word)
    )
    for doc_ids in doc_ids_by_entity.values():
        information_content = math.log(
            len(corpus_words) / len(context_words := find_words(doc_ids))
        )
        cooccurrence_counts = Counter(
            form for word in context_words for form in get_term_forms(word)
        )
        identifying_forms = {
            form
            for form, count in cooccurrence_counts.items()
            if 1 + math.log(count / corpus_counts[form]) / information_content > 0.9
        }
        for doc_id in doc_ids:
            identifying_forms_by_doc[doc_id] |= identifying_forms
    for doc_id, identifying_forms in identifying_forms_by_doc.items():
        redacted_spans = reference_pattern_spans(texts[doc_id])
        for word in find_words([doc_id]):
            if word[0].lower() in identifying_forms and all(
                end <= word.start() or word.end() <= start
                for _, start, end in redacted_spans
            ):
                max_identifying_level = max(
                    level
                    for level, form in enumerate(get_term_forms(word))
                    if form in identifying_forms
                )
                spans.append(
                    (
                        doc_id,
                        *word.span(),
                        [*get_term_forms(word), ""][max_identifying_level + 1],
                    )
                )
    return sorted(spans, key=repr)


def test_identifier_detection_matches_reference_patterns():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        *"@.-_+ ()é😀a07",
        "a@b.c",
        "255.",
        "256",
        "1.2.",
        "0001.",
        "4111 1111 1111 1111",
        "+1 555",
        "0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        spans = reference_pattern_spans(text)
        assert [mention[:3] for mention in find_identifiers(text)] == spans
        seen_kinds |= {kind for kind, _, _ in spans}
    assert seen_kinds == set(IDENTIFIER_KINDS)


def test_long_character_runs_are_scanned_once():
    text = (
        "a" * 500_000
        + " @ "
        + "7" * 500_000
        + " 1.2.3."
        + "9" * 10_000
        + " x@example.org"
    )
    assert [mention.kind for mention in find_identifiers(text)] == ["email"]


def test_sample_corpus_preserves_base_spans_and_pii_free_documents(spark, sample_dir):
    texts = dict(collect_tuples(read_corpus_table(spark, sample_dir), "doc_id", "text"))
    rows = personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        "term:" in row.spans for row in rows
    )
    for row in rows:
        spans = reference_pattern_spans(texts[row.doc_id])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans) and bool(row.spans) == bool(spans)


def test_identifying_terms_are_generalised_or_removed(spark):
    rows = [
        (1, "Write to Zyxa in Ambleside at kim@example.org."),
        (2, "😀 Ask KIM@example.org for Zyxa in Ambleside, Townend."),
        (3, "Townend office: kim@example.org"),
        (4, "Write to Qwerto at lee@example.org."),
        (5, "The office has Glimmer Fever and takes vexolin."),
        (6, "Ask for vexolin for glimmer fever, not glimmer fevers."),
    ]
    sanitised_df = sanitise(
        documents(spark, rows + FILLER_DOCUMENTS),
        SanitisationPolicy(protected_terms=("glimmer fever",)),
    )
    assert dict(collect_tuples(sanitised_df, "doc_id", "text")) == dict(
        FILLER_DOCUMENTS
    ) | {
        1: "Write to  in am* at [EMAIL].",
        2: "😀 Ask [EMAIL] for  in am*, town*.",
        3: "town* office: [EMAIL]",
        4: "Write to  at [EMAIL].",
        5: "The office  [PROTECTED] and ta* .",
        6: "Ask for  for [PROTECTED], no*  .",
    }


def test_removes_identifying_terms_throughout_documents_mentioning_the_entity(spark):
    filler = " ".join([FILLER_DOCUMENTS[0][1]] * 2)
    rows = [(i, f"Zyxa kim@example.org {filler} ZYXA.") for i in range(3)]
    rows += [
        (3, f"lee@example.org Qwerto {filler}" + " Qwerto," * 30),
        (4, f"10.0.0.1 {filler} Vexolin."),
    ]
    rows += [(5, "Ask for Zyxa.")]
    assert dict(
        collect_tuples(
            sanitise(documents(spark, rows + FILLER_DOCUMENTS)), "doc_id", "text"
        )
    ) == dict(FILLER_DOCUMENTS) | {
        **dict.fromkeys(range(3), f" [EMAIL] {filler} ."),
        3: f"[EMAIL]  {filler}" + " ," * 30,
        4: f"[IP] {filler} .",
        5: "Ask for Zyxa.",
    }


def test_sample_corpus_term_spans_match_reference(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    spans = (
        sanitise(docs)
        .selectExpr("doc_id", "inline(spans)")
        .where("kind = 'term'")
        .drop("kind")
    )
    assert collect_tuples(spans) == reference_term_spans(
        dict(collect_tuples(docs, "doc_id", "text"))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        *[(3, "x.10.0.0.1@example.org")] * 2,
        (4, "10.0.0.2; " * 20_000),
    ]
    docs = documents(spark, rows)
    sanitised_df = sanitise(docs)
    assert sanitised_df.columns == docs.columns
    assert collect_tuples(
        sanitised_df.selectExpr("doc_id", "text", "size(spans)", "document")
    ) == [
        (1, None, 0, "mine"),
        (2, "", 0, "mine"),
        *[(3, "[EMAIL]", 2, "mine")] * 2,
        (4, "[IP]; " * 20_000, 20_000, "mine"),
        (None, "[IP]", 1, "mine"),
    ]


def test_uses_one_python_worker_per_task(spark):
    def count_python_workers(plan_node) -> int:
        children = [
            plan_node.children().apply(i) for i in range(plan_node.children().size())
        ]
        return bool(re.search("Python|Arrow|Pandas", plan_node.nodeName())) + max(
            map(count_python_workers, children), default=0
        )

    sanitised_df = sanitise(
        documents(
            spark, [(1, "Write to Qwerto at lee@example.org."), *FILLER_DOCUMENTS]
        )
    )
    assert collect_tuples(sanitised_df.where("doc_id = 1"), "text", "spans.kind") == [
        ("Write to  at [EMAIL].", ["email", "term"])
    ]
    assert count_python_workers(sanitised_df._jdf.queryExecution().sparkPlan()) == 1


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
