"""The insults, name and email address in these tests are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from milepost.sources.scratch import materialize
from tests.llm.corpus import (
    make_document_table,
    documents,
    generate_text,
    collect_tuples,
)


def write_labels(data_dir, toxicity_labels: dict[int, int]) -> None:
    table = pa.table(
        {
            "doc_id": pa.array(toxicity_labels.keys(), pa.int64()),
            "toxic": pa.array(toxicity_labels.values(), pa.int32()),
        }
    )
    pq.write_table(table, data_dir / "labels.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (
            i,
            generate_text(i) + " blockhead" * (i % 4 == 0),
            "en",
            ("web", "books", None)[i % 3],
        )
        for i in range(200)
    ]
    write_labels(tmp_path, {i: int(i % 4 == 0) for i in range(160)})
    long_text = generate_text(300, 30_000)
    rows += [
        rows[1],
        (201, rows[2][1].upper()),
        (300, long_text),
        (301, long_text + " more"),
        (302, None),
        (303, ""),
    ]
    rows += [
        (None, generate_text(304), None, None),
        (305, "Write to Qwerto at kim@example.org."),
    ]
    rows += [(i, f"Write to us at noon. {generate_text(i)}") for i in range(310, 320)]
    docs, outputs = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns and collect_tuples(
            docs.select("row", "score", "spans").distinct()
        ) == [("mine",) * 3]
        outputs[name] = collect_tuples(docs, "doc_id", "text", "n_chars")
    id_counts = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        row[0] for row in rows if "blockhead" not in (row[1] or "")
    )
    assert id_counts["simhash_near_dedup"] == id_counts["toxicity"] - Counter(
        [1, 201, 301, 303]
    )
    assert set(outputs["pii"]) - set(outputs["simhash_near_dedup"]) == {
        (305, "Write to  at [EMAIL].", 21)
    }
    assert id_counts["pii"] == id_counts["simhash_near_dedup"]
    assert (
        set(outputs["source_mixing"]) <= set(outputs["pii"])
        and max(id_counts["source_mixing"].values()) == 2
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        Counter(row.doc_id for row in pieces.where("start = 0").collect())
        == id_counts["source_mixing"]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
