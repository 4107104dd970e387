"""Tests for language identification from text, HTML language tags and URLs."""

import pytest

from tests.llm.texts import to_multiset, make_docs_df, with_conflicting_columns
from titlekit.llm.language import LanguageIdentifier, TrigramModel, extract_html_text

# Two synthetic languages of equal size, with one word in common.
NORTH = "brisk frost knoll taxi"
SOUTH = "amora luneo vialu taxi"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, NORTH, "NO"),
        (2, SOUTH, "so"),
        (3, "unlabelled", None),
        (4, None, "xx"),
    ]
    return TrigramModel.fit(make_docs_df(spark, rows, "lang"))


def test_url_and_declared_language_resolve_ambiguous_text(spark, model, either_join):
    background_pages = [(NORTH, f"https://site{i}.nn/", "no-NO") for i in range(60)]
    background_pages += [(SOUTH, f"https://site{i}.ss/", "so") for i in range(40)]
    background_pages += [(SOUTH, "http://user@WWW.Abroad.nn:80/a?b", None)] * 40 + [
        (NORTH, "http://north.abroad.nn", None)
    ] * 20
    cases = {
        (EITHER, "https://new.nn/", None): "no",
        (EITHER, "https://new.ss/", None): "so",
        (EITHER, "https://new.abroad.nn/", None): "so",
        (EITHER, "https://north.abroad.nn/x", None): "no",
        (EITHER, None, "so"): "so",
        (EITHER, None, "NO"): "no",
        (f"{NORTH} " * 55 + f"{SOUTH} " * 45, "https://new.ss/", "so"): "so",
        (f"{NORTH} {NORTH}", "https://www.abroad.nn/", "so"): "no",
    }
    pages = make_docs_df(
        spark,
        [(i, *page) for i, page in enumerate([*cases, *background_pages])],
        "url",
        "declared",
    )
    result = (
        LanguageIdentifier(model, "url", "declared")
        .identify(pages)
        .orderBy("doc_id")
        .take(len(cases))
    )
    assert [row.language for row in result] == list(cases.values())


def test_unreliable_language_tag_is_downweighted(spark, model):
    rows = [(1, EITHER, "no")] + [(2, NORTH, "no"), (2, SOUTH, "no")] * 200
    result = (
        LanguageIdentifier(model, declared="declared")
        .identify(make_docs_df(spark, rows, "declared"))
        .filter("doc_id = 1")
    )
    assert result.first().confidence < 0.52


def test_drops_undetermined_rows_and_preserves_others(spark, model):
    identified_rows = [
        (1, NORTH, "a"),
        (1, NORTH, "a"),
        (None, SOUTH, None),
        (2, f"{NORTH} {f'{SOUTH} ' * 50_000}", ""),
    ]
    undetermined_rows = [
        (1, None, "a"),
        (3, "", "a"),
        (4, "12 + 34", "a"),
        (5, "другой язык", "a"),
        (None, None, None),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, identified_rows + undetermined_rows, "source")
    )
    identifier = LanguageIdentifier(model, address="source")
    result = identifier.keep_identified(docs)
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text", "source")) == to_multiset(
        identified_rows
    )
    assert to_multiset(
        identifier.keep_identified(docs, ["so"]).select("doc_id")
    ) == to_multiset([(None,), (2,)])


def test_tie_resolves_to_first_language(spark, model):
    assert LanguageIdentifier(model).identify(
        make_docs_df(spark, [(1, EITHER)])
    ).first()[:3] == (1, "no", 0.5)


def test_untrained_model_and_empty_input(spark, model):
    untrained = TrigramModel.fit(make_docs_df(spark, [], "lang"))
    assert tuple(
        LanguageIdentifier(untrained)
        .identify(make_docs_df(spark, [(1, NORTH)]))
        .first()
    ) == (1, "und", 0.0, "und")
    assert LanguageIdentifier(model).identify(make_docs_df(spark, [])).count() == 0


def test_fit_ignores_empty_and_undetermined_labels(spark):
    rows = [
        (1, NORTH, " no "),
        (2, SOUTH, "so"),
        (3, "другой язык", "UND"),
        (4, "άλλη", ""),
        (5, "12 + 34", "no"),
    ]
    docs = make_docs_df(spark, rows, "lang")
    fitted_model = TrigramModel.fit(docs)
    assert fitted_model.languages == ["no", "so"]
    assert to_multiset(
        LanguageIdentifier(fitted_model).keep_identified(docs)
    ) == to_multiset(rows[:2])


def test_model_fitted_without_labels_keeps_all_rows(spark):
    docs = make_docs_df(
        spark, [(1, NORTH, None), (2, SOUTH, None), (3, None, None)], "lang"
    )
    assert to_multiset(
        LanguageIdentifier(TrigramModel.fit(docs)).keep_identified(docs)
    ) == to_multiset(docs)


def test_extracts_visible_text_and_language_tag_from_html(spark):
    page = "<HTML dir=ltr LANG='de-AT'><script>a = '</p>'</script><nav>menu</nav><!-- x --><p>one&amp;<b>two</b>"
    parsed = extract_html_text(
        make_docs_df(
            spark,
            [(1, "old", page), (2, None, None), (3, None, "<p lang=fr>x")],
            "html",
        )
    )
    actual = {
        row.doc_id: (row.text and row.text.split(), row.declared)
        for row in parsed.collect()
    }
    assert actual == {1: (["one", "two"], "de"), 2: (None, None), 3: (["x"], None)}
