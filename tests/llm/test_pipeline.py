"""Test that each pipeline stage is applied to the previous stage's output."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.building import make_df, values
from tests.llm.test_toxicity import LABELS_SCHEMA, abusive
from tests.llm.texts import documents, edited, make_edge_case_rows, prose
from wardlake.llm.stages import remove_near_duplicates
from wardlake.llm.token_files import read_token_store
from wardlake.session import session_setting


def write_corpus(spark, location, rows, labels, items):
    tables = {
        "documents": documents(spark, rows, "source string"),
        "labels": make_df(spark, LABELS_SCHEMA, labels),
        "benchmark": make_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet((location / f"{name}.parquet").uri)
    return tables["documents"]


def test_each_stage_removes_only_expected_documents(spark, root):
    rng = Random(19)
    item, original = prose(rng, 25), prose(rng, 200)
    texts = {n: (abusive if n < 60 else prose)(rng, 80) for n in range(300)}
    texts |= {300: original, 301: original, 302: edited(rng, original, 1)}
    texts |= {303: f"{prose(rng, 50)} {item}"}
    rows = [
        (*row, rng.choice(["a", "b", "b", None]))
        for row in [*texts.items(), *make_edge_case_rows()]
    ]
    labels = [(n, int(n < 60)) for n in range(300)]
    docs = write_corpus(spark, root / "in", rows, labels, [(0, item)])

    index_df = corpus_pipeline.run(spark, (root / "in").uri, (root / "out").uri)
    *stage_dfs, _ = (
        spark.read.parquet((root / "out" / name).uri)
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs.columns for df in stage_dfs)
    input_ids, non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        Counter(values(df, "doc_id")) for df in (docs, *stage_dfs)
    )
    assert input_ids - non_toxic_ids == Counter(range(60))
    assert non_toxic_ids - deduped_ids == Counter([301, 302, 9007])
    assert deduped_ids - decontaminated_ids == Counter([303])
    assert set(mixed_ids) < set(decontaminated_ids) and mixed_ids - decontaminated_ids
    assert Counter(values(index_df, "doc_id")) == mixed_ids
    assert (
        read_token_store(spark, (root / "out/tokens").uri).count() == mixed_ids.total()
    )


def test_empty_corpus_produces_no_tokens(spark, root):
    write_corpus(spark, root, [], [], [])
    assert corpus_pipeline.run(spark, root.uri).count() == 0


def test_removes_near_duplicates_with_multiple_arrow_batches_per_partition(spark):
    rng = Random(23)
    originals = [prose(rng, 200) for _ in range(30)]
    docs = documents(
        spark, [*enumerate(originals + [edited(rng, t, 1) for t in originals])]
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        deduped_df = remove_near_duplicates(spark, docs.coalesce(1), "")
        assert values(deduped_df, "doc_id") == list(range(30))
