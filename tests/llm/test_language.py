"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import pytest
from pyspark.sql import functions as F

from rebuy.llm.language import (
    UNDETERMINED,
    extract_declared_language,
    identify_languages,
    keep_identified,
    extract_visible_text,
)
from rebuy.llm.language_model import fit_language_model
from rebuy.llm.tables import read_corpus_table
from tests.llm.support import table, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
EVIDENCE_SCHEMA = "name string, text string, host string, declared string"
# Two synthetic languages with the same structure, so their shared word is equally likely in both.
GERMAN = "der hund"
FRENCH = "les mots"
SHARED = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{GERMAN} {SHARED}", "de"),
        (f"{FRENCH} {SHARED}", "fr"),
        (None, "de"),
        ("ignored", None),
        ("1 2", "xx"),
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    fitted_model = fit_language_model(docs.filter(~is_held_out), sample_rows=50)
    predictions = identify_languages(
        docs.filter(is_held_out), fitted_model, host="source"
    )
    accuracy, acceptance_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.99


def test_each_signal_resolves_ambiguous_text(spark, model):
    def make_site_rows(host, text, num_pages):
        return [(None, f"{text} {i}", host, None) for i in range(num_pages)]

    rows = (
        make_site_rows("de.shop.com", GERMAN, 40)
        + make_site_rows("fr.shop.com", FRENCH, 40)
        + make_site_rows("a.blog.com", FRENCH, 40)
    )
    rows += make_site_rows("a.news.com", GERMAN, 40)
    cases = [
        ("host", SHARED, "DE.shop.com:8080", None, "de"),
        ("other host", SHARED, "fr.shop.com", None, "fr"),
        ("domain", SHARED, "new.blog.com", None, "fr"),
        ("suffix", SHARED, "unseen.fr", "xx", "fr"),
        ("declaration", SHARED, None, "fr", "fr"),
        ("text against all", f"{GERMAN} " * 50_000, "fr.shop.com", "fr", "de"),
    ]
    docs = table(spark, rows + [case[:4] for case in cases], EVIDENCE_SCHEMA)
    predictions = (
        identify_languages(docs, model, host="host", declared="declared")
        .dropna(subset="name")
        .collect()
    )
    assert {row.name: row.language for row in predictions if row.accepted} == {
        case[0]: case[4] for case in cases
    }


def test_rejects_ties_and_unknown_languages(spark, model):
    texts = [None, "", "12 + 34", "Ελληνικά γράμματα", SHARED, SHARED]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "language", "vote", "row_key"
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(texts) and not any(
        row.accepted for row in predictions
    )
    expected = dict.fromkeys(texts, (UNDETERMINED, 0.0)) | {SHARED: ("de", 0.5)}
    assert {row.text: (row.language, row.confidence) for row in predictions} == expected


def test_filter_keeps_accepted_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(1, GERMAN), (1, GERMAN), (1, None), (None, FRENCH)]), "accepted"
    )
    accepted_df = keep_identified(docs, model)
    assert accepted_df.columns == docs.columns and sorted(
        row.text for row in accepted_df.collect()
    ) == [GERMAN, GERMAN, FRENCH]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = {
        '<HTML dir=ltr LANG="de-AT"><script>a="</p>"</script><nav>menu</nav><!-- x --><p>der&nbsp;hund': (
            GERMAN,
            "de",
        ),
        '<meta http-equiv="Content-Language" content="fr">les mots<style>never closed': (
            FRENCH,
            "fr",
        ),
        '<html><p lang="fr">1 < 2': ("1 < 2", ""),
    }
    html_df = table(spark, [(html,) for html in pages], "html string")
    extracted_df = html_df.select(
        "html", extract_visible_text("html"), extract_declared_language("html")
    )
    assert {
        html: (" ".join(text.split()), declared)
        for html, text, declared in extracted_df.collect()
    } == pages


def test_handles_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, GERMAN)]), untrained_model)
        .first()
        .language
        == UNDETERMINED
    )
