"""Tests for text processing on very long inputs and incremental loads."""

from datetime import date

from tests.building import make_df, values
from wardlake.sources.dataset import INPUT_SCHEMAS
from wardlake.sources.tables import AppendTable, SnapshotTable
from wardlake.text import chunks, complaints

COMPLAINTS_SCHEMA = "event_id string, patient_id string, encounter_id string, chief_complaint_clean string"


def make_lexicon(spark, **categories):
    terms = [(term, "symptom", category) for term, category in categories.items()]
    return make_df(spark, INPUT_SCHEMAS["complaint_lexicon"], terms)


def test_last_token_of_long_note_breaks_category_tie(spark):
    note = "cough fall " * 200_000 + "cough"
    complaints_df = make_df(spark, COMPLAINTS_SCHEMA, [("e1", "P1", "E1", note)])
    counts_df = complaints.category_counts(
        complaints_df, make_lexicon(spark, cough="respiratory", fall="trauma")
    )
    assert values(counts_df) == [("respiratory", 1, 1)]


def test_chunking_long_document_is_lossless(spark):
    body = " ".join(f"Sentence {number}." for number in range(200_001))
    chunks_df = chunks.split_into_chunks(
        make_df(spark, "id int, body string", [(7, body)]), "id", "body", size=3
    )
    _, ids, texts = zip(*values(chunks_df, "chunk_no", "chunk_id", "text"))
    assert (ids[0], ids[-1]) == ("7-C01", "7-C66667")
    assert " ".join(texts) == body


def test_existing_text_keeps_category_when_lexicon_changes(spark, root):
    table = AppendTable(root)
    first_df = make_df(spark, COMPLAINTS_SCHEMA, [{complaints.TEXT_COLUMN: "cough"}])
    second_df = first_df.union(
        make_df(spark, COMPLAINTS_SCHEMA, [{complaints.TEXT_COLUMN: "dry cough"}])
    )
    complaints.update_categories(table, first_df, make_lexicon(spark))
    stored_df = complaints.update_categories(
        table, second_df, make_lexicon(spark, cough="respiratory")
    )
    assert values(stored_df) == [("cough", "general"), ("dry cough", "respiratory")]


def test_reloading_all_versions_does_not_restore_superseded_text(spark, root):
    versions = [
        ("D", date(2026, 3, 1), "T", "A. B. C."),
        ("D", date(2026, 3, 2), "T", "A. X."),
    ]
    policies_df = make_df(spark, INPUT_SCHEMAS["policy_documents"], versions)
    table = SnapshotTable(root / "chunks")
    log = AppendTable(root / "log")
    for _ in range(2):
        chunks.load_policies(table, log, policies_df)
    assert values(table.read(), "chunk_id", "text") == [
        ("D-C01", "A. X."),
        ("D-C02", "C."),
    ]
    assert (table.numbers(), log.read().count()) == ([0, 1], 4)


def test_inserts_backdated_new_document_but_ignores_stale_version(spark, root):
    table = SnapshotTable(root / "chunks")
    log = AppendTable(root / "log")
    loads = [
        [("D", date(2026, 3, 1), "T", "Same."), ("D", date(2026, 3, 5), "T", "Same.")],
        [
            ("D", date(2026, 3, 4), "T", "Withdrawn."),
            ("N", date(2026, 3, 4), "T", "New."),
        ],
    ]
    for versions in loads:
        chunks.load_policies(
            table, log, make_df(spark, INPUT_SCHEMAS["policy_documents"], versions)
        )
    assert values(table.read(), "chunk_id", "text") == [
        ("D-C01", "Same."),
        ("N-C01", "New."),
    ]
