import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from samefirm.llm import jobs
from samefirm.llm.tables import DOCUMENTS, LABELS, read_documents
from samefirm.llm.tokenizing import TOKEN_DTYPE
from samefirm.sources.outputs import SnapshotTable
from tests.llm.test_repeats import reference_span_removals
from tests.llm.test_simhash import reference_groups
from tests.support import rows
from tests.test_lost_executors import losing_shuffle_output

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(
    spark, labelled_dir, tokenizer_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, labelled_dir, str(tmp_path)).collect()
    stage_outputs = [
        SnapshotTable(spark, f"{tmp_path}/{name}").read() for name in STAGES
    ]
    assert all(df.schema == DOCUMENTS.schema for df in stage_outputs[:4])
    filtered, deduplicated, cleaned, mixed = (df.collect() for df in stage_outputs[:4])

    accepted_ids = {row.doc_id for row in filtered}
    labels = LABELS.read(spark, labelled_dir).collect()
    assert Counter(map(tuple, filtered)) < rows(read_documents(spark, labelled_dir))
    assert (
        np.mean([(row.doc_id in accepted_ids) == row.quality for row in labels]) > 0.98
    )

    group_ids = {group_id for *_, group_id in reference_groups(filtered, max_bits=2)}
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(group_ids)
        != sorted(accepted_ids)
    )

    removals = {
        doc_id: (retained, spans)
        for doc_id, _, spans, retained in reference_span_removals(deduplicated, 100)
    }
    assert len(cleaned) == len(deduplicated) and any(
        spans for _, spans in removals.values()
    )
    for row in cleaned:
        retained, spans = removals[row.doc_id]
        assert row.text.encode("ascii", "ignore") == re.sub(
            rb"[\x80-\xff]", b"", retained
        )
        assert 0 <= len(retained) - len(row.text.encode()) <= 6 * len(spans)
        assert row.n_chars == len(row.text)

    assert set(mixed) < set(cleaned) and max(Counter(mixed).values()) in (2, 3)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.TOKENIZER_FILE))
    expected = Counter(
        (r.doc_id, i) for r in mixed for i in [*tokenizer.encode(r.text).ids, 2]
    )
    actual = Counter(
        (r.doc_id, i)
        for r in packed
        for i in np.frombuffer(r.ids, TOKEN_DTYPE).tolist()
    )
    assert actual == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_documents, no_documents, name
):
    apply_stage = STAGES[name]
    result = apply_stage(spark, odd_documents, sample_dir)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert rows(result.filter("piece = 0"), "doc_id") == rows(
            odd_documents, "doc_id"
        )
    else:
        assert result.dtypes == odd_documents.dtypes
        output_rows, input_rows = (
            set(rows(df.drop("text", "n_chars"))) for df in (result, odd_documents)
        )
        assert output_rows and output_rows <= input_rows
    assert apply_stage(spark, no_documents, sample_dir).collect() == []


@pytest.mark.parametrize("job", [jobs.cut_repeated_passages, jobs.score_cross_entropy])
def test_sharded_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, job
):
    with losing_shuffle_output(spark):
        recovered_rows = rows(job(spark, sample_dir).drop("spans"))
    assert recovered_rows == rows(job(spark, sample_dir).drop("spans"))
