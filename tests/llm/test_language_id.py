"""Test language identification: held-out accuracy, multiple centroids per language and unknown languages."""

from pyspark.sql.functions import avg, col

from millrace.llm import queries
from millrace.llm.language_id import add_language, fit_language_centroids
from millrace.sources.datasets import from_records, load_table
from tests.llm.corpus import collect_by_doc_id, make_documents, prose
from tests.support import get_data_dir

LATIN = "ka lo mi nu pe".split()
CYRILLIC = "ка ло ми ну пе".split()
OTHER = "sh th wr gh ck".split()


def test_detects_multi_script_language_and_rejects_unknown_languages(spark):
    language_syllables = [
        ("sr", LATIN),
        ("sr", CYRILLIC),
        ("xx", OTHER),
        (None, ["zz", "qq"]),
    ]
    rows = [
        (lang, prose(i, 20 + 3 * i, syllables))
        for lang, syllables in language_syllables
        for i in range(40)
    ]
    labelled_df = from_records(
        spark, [*rows, ("yy", None), ("yy", "123")], "lang string, text string"
    )
    model = fit_language_centroids(
        labelled_df, centroids_per_language=2, examples_per_language=60
    )
    texts = [
        *(prose("new", 300, syllables) for _, syllables in language_syllables),
        None,
        "",
        "12 + 3 !",
    ]
    predictions = collect_by_doc_id(
        add_language(make_documents(spark, texts), model),
        "nearest_lang",
        "lang_similarity",
        "detected_lang",
    )
    assert model.languages.tolist() == ["sr", "sr", "xx", "xx"]
    assert [detected for _, _, detected in predictions[:4]] == ["sr", "sr", "xx", "und"]
    assert min(similarity for _, similarity, _ in predictions[:3]) > 0.9
    assert (
        predictions[3][0] in ("sr", "xx")
        and predictions[4:] == [("und", 0.0, "und")] * 3
    )


def test_prediction_uses_full_text(spark):
    rows = [("sr", prose(1, 200, LATIN)), ("xx", prose(2, 200, OTHER))]
    model = fit_language_centroids(
        from_records(spark, rows, "lang string, text string")
    )
    text = f"{prose(3, 500, LATIN)} {prose(4, 20_000, OTHER)}"
    assert collect_by_doc_id(
        add_language(make_documents(spark, [text]), model), "nearest_lang"
    ) == ["xx"]


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    held_out_df = queries.language_predictions(spark, data_dir).filter("held_out")
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert (
        held_out_df.join(load_table(spark, data_dir, "documents"), "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        > 0.97
    )
