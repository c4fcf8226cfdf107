"""End-to-end tests for the corpus pipeline. The test documents and password are synthetic."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, records
from tripline.llm.sentence_pieces import load_piece_model
from tripline.session import scratch_table


def document(doc_id, text, lang="en", source="b"):
    return doc_id, text, lang, source, None if text is None else len(text)


CLEAN_DOCS = [
    *(document(n, generate_text(n), source="a") for n in range(30)),
    *(document(n, generate_text(n, lang="de"), "de", None) for n in range(30, 40)),
    document(40, generate_text(40, 20_000)),
]
UNLABELLED_DOC = document(41, generate_text(41, lang="de"), None)
DOC_WITH_SECRET = document(
    42, f"{generate_text(42)} password = 'hunter22' end", source=None
)
NULL_ID_DOC = document(None, generate_text(43))
UNDETERMINED_LANGUAGE_DOCS = [
    document(50, None),
    document(51, ""),
    document(52, "12 + 34"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    document(60, generate_text(1).upper()),
    document(61, generate_text(40, 20_000) + " the"),
]
CORPUS = [
    *CLEAN_DOCS,
    UNLABELLED_DOC,
    DOC_WITH_SECRET,
    NULL_ID_DOC,
    *UNDETERMINED_LANGUAGE_DOCS,
    *DUPLICATE_DOCS,
]


def test_stages_transform_rows_and_preserve_schema(spark, tmp_path):
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, CORPUS))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes
            == with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, [])).dtypes
        )
        docs = scratch_table(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(records(docs))
    language_filtered, deduplicated, redacted, mixed = (
        Counter(tuple(row.values())[:5] for row in rows) for rows in stage_outputs[:4]
    )

    retained_docs = [*CLEAN_DOCS, NULL_ID_DOC, document(41, UNLABELLED_DOC[1], "de")]
    assert language_filtered == Counter(
        [*retained_docs, DOC_WITH_SECRET, *DUPLICATE_DOCS]
    )
    assert deduplicated == Counter([*retained_docs, DOC_WITH_SECRET])
    redacted_doc = document(42, f"{generate_text(42)} [REDACTED]' end", source=None)
    assert redacted == Counter([*retained_docs, redacted_doc])
    assert (
        set(mixed) <= set(redacted) and mixed[redacted_doc] == mixed[CLEAN_DOCS[0]] == 3
    )
    mixed_ids = [row["doc_id"] for row in stage_outputs[3]]
    assert (
        sum(prev_id == next_id for prev_id, next_id in pairwise(mixed_ids))
        < len(mixed_ids) / 10
    )
    model = load_piece_model()
    decoded = [
        (row["doc_id"], model.decode(np.array(row["token_ids"])))
        for row in stage_outputs[4]
    ]
    assert Counter(decoded) == Counter(row[:2] for row in mixed.elements())


def test_pipeline_runs_on_sample_data(spark, sample_dir):
    rows = records(corpus_pipeline.run(spark, sample_dir).drop("token_ids"))
    assert all(row["round_trip"] and row["n_tokens"] for row in rows)
    assert max(Counter(row["doc_id"] for row in rows).values()) in (2, 3)


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    data_dir = write_table(
        create_df(spark, DOCUMENTS_SCHEMA, rows), tmp_path, "documents"
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
