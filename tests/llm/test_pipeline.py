from collections import Counter

import corpus_pipeline
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.support import (
    SYLLABLES,
    collect_dicts,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
    write_documents,
)

FOOTER = generate_text(99, 12)


def make_corpus():
    languages = list(SYLLABLES) * 20
    rows = [
        {"doc_id": n, "text": generate_text(n, 80, lang), "lang": lang}
        for n, lang in enumerate(languages)
    ]
    edge_cases = {
        **{100: None, 101: "", 102: "12 34 56"},
        **{
            110: f"{generate_text(110, 50)}\n{FOOTER}",
            111: f"{generate_text(111, 50)}\n{FOOTER}",
            112: rows[0]["text"],
        },
        **{
            120: generate_text(120, 60_000),
            121: generate_text(120, 60_001),
            None: generate_text(130, 50),
        },
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_cases.items()
    ] + [rows[1]]
    return [
        {
            **row,
            "source": ("x", "y", "y", None)[(row["doc_id"] or 0) % 4],
            "n_chars": -1,
        }
        for row in rows
    ]


def test_each_stage_processes_previous_stage_output(spark):
    docs = documents(spark, make_corpus())
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENTS_SCHEMA)
        docs = checkpoint_dataframe(stage(spark, with_clashing_columns(docs), "unused"))
        results.append(collect_dicts(docs))
    language_filtered, line_deduped, doc_deduped, mixed, sequences = results
    id_counts = [
        Counter(row["doc_id"] for row in rows) for rows in (make_corpus(), *results)
    ]

    assert id_counts[0] - id_counts[1] == Counter([100, 101, 102]) and all(
        row["lang"] for row in language_filtered
    )
    assert id_counts[1] - id_counts[2] == Counter([112])
    changed = [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in line_deduped
        if row not in language_filtered
    ]
    assert changed == [(111, generate_text(111, 50), len(generate_text(111, 50)))]
    assert id_counts[2] - id_counts[3] == Counter([121, 1])
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (doc_deduped, mixed)
    )
    assert (
        max(id_counts[4].values()) == 2
        and abs(words_after - 1.5 * words_before) <= 30_100
    )
    assert (
        Counter(row["doc_id"] for row in sequences if row["first_token"] == 0)
        == id_counts[4]
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert "batch" in result.columns and result.collect() == []
