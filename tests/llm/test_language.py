"""Test language identification fallback when stronger signals are absent. Pages are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df, values
from tests.llm.texts import documents, make_edge_case_rows, prose
from wardlake.llm import corpus, queries
from wardlake.llm.language import identify_languages, train_text_model

PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {"de": "sch ung ei ü keit", "en": "th ing wh ly ea", "fr": "eau é oi que è"}


def generate_text(language, num_words=40, seed=0):
    return prose(Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    labels = {"de": "DE", "en": "en-GB", "fr": "fr"}
    rows = [
        (n, generate_text(code, 300, n), label)
        for n in range(5)
        for code, label in labels.items()
    ]
    unlabelled = [
        (*row, label)
        for row in make_edge_case_rows(longest=10)
        for label in (None, "unknown")
    ]
    return train_text_model(documents(spark, rows + unlabelled, "lang string"))


def test_identifies_language_from_strongest_available_signal(spark, model):
    host_languages = {
        "a.shop.example": "en",
        "b.example.de": "de",
        "fr.mixed.example": "fr",
    }
    crawl = [
        (f"https://{host}/{n}", f"<html lang={code}><p>{generate_text(code, seed=n)}")
        for host, code in host_languages.items()
        for n in range(60 if code == "en" else 25)
    ]
    boilerplate = f"<script>{generate_text('en', 500)}</script><nav>{generate_text('en', 500)}</nav><!-- th -->"
    cases = [
        (
            "fr",
            "http://b.example.de/",
            f"<html lang='de'>{boilerplate}{generate_text('fr')}",
        ),
        ("fr", "http://user@FR.mixed.example:80/x", "<html></html>"),
        ("fr", "http://new.mixed.example/", None),
        ("de", "http://never-seen.de/", ""),
        ("de", None, '<HTML dir="ltr" LANG="de-AT">'),
        ("fr", "", '<meta content="fr" http-equiv="Content-Language">'),
        ("fr", None, "&eacute;&egrave;&eacute; &egrave;&eacute;"),
        ("en", None, '<html lang="zz">12345'),
        ("en", None, None),
        (
            "de",
            "not a url",
            f"{generate_text('en', 50)} {'<' * 50_000} {generate_text('de', 50_000)}",
        ),
    ]
    rows = [(-1, *page) for page in crawl] + [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "votes", "text"], lit(1))
    )
    actual = values(
        identify_languages(pages, model), "page_id", "language", "confidence"
    )
    assert len(actual) == len(rows)
    assert [language for n, language, _ in actual if n >= 0] == [
        case[0] for case in cases
    ]
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in actual)


def test_excludes_page_from_own_prior_and_breaks_ties_alphabetically(spark, model):
    page_df = make_df(spark, PAGES_SCHEMA, [(None, "http://www.site.co.uk/", "<p>1")])
    actual = values(
        identify_languages(page_df, model), "language", "confidence", "suffix"
    )
    assert actual == [("de", pytest.approx(1 / 3), "co.uk")]


def test_handles_empty_pages_and_empty_training_data(spark, model):
    assert identify_languages(make_df(spark, PAGES_SCHEMA, []), model).count() == 0
    untrained_model = train_text_model(documents(spark, [], "lang string"))
    page_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.example/", "words")])
    assert values(identify_languages(page_df, untrained_model), "language") == ["und"]


def test_classifies_held_out_documents_from_text_only(spark, larger_sample_dir):
    docs = corpus.table(spark, larger_sample_dir, "documents")
    is_held_out = corpus.in_fold(0, 5)
    pages = docs.filter(is_held_out).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    predicted_df = identify_languages(
        pages, train_text_model(docs.filter(~is_held_out))
    )
    pairs = values(
        predicted_df.join(docs, col("page_id") == col("doc_id")), "language", "lang"
    )
    assert sum(prediction == label for prediction, label in pairs) / len(pairs) > 0.95


def test_page_languages_query_matches_language_in_url(spark, larger_sample_dir):
    pages = corpus.table(spark, larger_sample_dir, "pages")
    pairs = values(
        queries.page_languages(spark, larger_sample_dir).join(pages, "page_id"),
        "language",
        "url",
    )
    assert sum(f"/{language}/" in url for language, url in pairs) / pages.count() > 0.95
